"""All keys and tokens here are made up for the tests; none opens anything."""

import base64
import re
import time

import pytest

from towerlens.llm.corpus import documents
from towerlens.llm.secrets import find_secrets, redact, redact_secrets, run_secret_scan


def der(tag, content):
    size = len(content)
    return bytes([tag]) + (bytes([size]) if size < 128 else b"\x82" + size.to_bytes(2)) + content


MADE_UP_KEY = der(0x30, b"\x02\x01\x00" + der(0x30, der(0x06, b"\x2b\x65\x70")) + der(0x04, bytes(range(40))))
MADE_UP_HEADER = base64.urlsafe_b64encode(b'{"alg":"HS256","typ":"JWT"}').decode().rstrip("=")


def spans_by_hand(text):
    """The three patterns, applied literally."""
    out = []
    assign = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    out += [("assign", *m.span()) for m in re.finditer(assign, text, re.I | re.A) if len(m[2]) >= 8]
    out += [("access", *m.span()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
    out += [("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
    return sorted(out, key=lambda s: (s[1], ("assign", "access", "hex").index(s[0])))


def test_patterns_on_all_documents(spark, data_root):
    data = f"{data_root}/sf0.01"
    texts = {r.doc_id: r.text or "" for r in documents(spark, data).collect()}
    found = run_secret_scan(spark, data).collect()
    for r in found:
        want = [":".join(map(str, s)) for s in spans_by_hand(texts[r.doc_id])]
        got = [s for s in r.spans.split(",") if s.split(":")[0] in ("assign", "access", "hex")]
        assert got == want and r.n_assign + r.n_access + r.n_hex == len(want)
    assert any(r.spans for r in found)


def test_structure_decides():
    encoded = base64.b64encode(MADE_UP_KEY).decode()
    token = f"{MADE_UP_HEADER}.e30.c2ln"
    assert find_secrets(f"x {encoded}\ny") == [("key", 2, 2 + len(encoded))]
    assert find_secrets(f"{encoded[:40]}\n{encoded[40:]}\nnext") == [("key", 0, len(encoded) + 1)]
    ssh = b"openssh-key-v1\0" + 3 * b"\0\0\0\4none" + b"\0\0\0\1" + 2 * (b"\0\0\0\x20" + bytes(32))
    assert [s[0] for s in find_secrets(base64.b64encode(ssh).decode())] == ["key"]
    assert find_secrets(base64.b64encode(ssh[:-1]).decode()) == []
    assert [s[0] for s in find_secrets("k " + MADE_UP_KEY.hex())] == ["hex", "key"]
    assert find_secrets(f"é {token}.") == [("jwt", 2, 2 + len(token))]
    broken = base64.b64encode(MADE_UP_KEY[:1] + b"\x7f" + MADE_UP_KEY[2:]).decode()
    assert find_secrets(broken) == []
    assert find_secrets("eyJub3QiOiJhIHRva2VuIn0.e30.c2ln") == []
    assert find_secrets(None) == find_secrets("") == []
    assert redact(f"a {token} b PASSWORD = hunter2hunter2!") == "a [secret] b [secret]!"


MADE_UP_RSA = der(0x30, b"\x02\x01\x00" + b"".join(der(0x02, bytes(range(i, i + 60))) for i in range(1, 9)))
MADE_UP_DSA = der(0x30, b"\x02\x01\x00" + b"".join(der(0x02, bytes(range(i, i + 60))) for i in range(1, 6)))


@pytest.mark.parametrize("key", [MADE_UP_KEY, MADE_UP_RSA, MADE_UP_DSA])
@pytest.mark.parametrize("gap", ["\n", "\r\n", "\\n", "\\r\\n", "\\\\n", "\n    ", "\n\t", " "])
def test_written_forms_of_keys(key, gap):
    encoded = base64.b64encode(key).decode()
    body = gap.join(encoded[i:i + 64] for i in range(0, len(encoded), 64))
    pem = f"-----BEGIN PRIVATE KEY-----{gap}{body}{gap}-----END PRIVATE KEY-----"
    assert redact(f"a: {pem}{gap}then {pem} end") == f"a: {pem}{gap}then {pem} end".replace(body, "[secret]")
    whole = base64.b64encode(pem.encode()).decode()
    assert redact(f"data: {whole}\nnext: words") == "data: [secret]\nnext: words"


def test_many_candidates_in_a_long_text():
    # Public keys made up for the test: an algorithm, then a bit string. A private key comes last.
    public = base64.b64encode(der(0x30, der(0x30, der(0x06, b"\x2b\x65\x70")) + der(0x03, bytes(range(250))))).decode().rstrip("=")
    private = base64.b64encode(MADE_UP_KEY).decode()
    start = time.time()
    assert [k for k, *_ in find_secrets(f"{public}\nplain words follow " * 10000 + private)] == ["key"]
    ssh = base64.b64encode(b"openssh-key-v1\0" + b"\0\0\xff\xff" * 30).decode()
    assert find_secrets(f"{ssh}\nplain words " * 3000) == []
    assert time.time() - start < 10


def test_key_far_into_an_encoded_bundle():
    part = "-----BEGIN CERTIFICATE-----\n" + "QUJD" * 16 + "\n-----END CERTIFICATE-----\n"
    bundle = part * 3000 + f"-----BEGIN PRIVATE KEY-----\n{base64.b64encode(MADE_UP_KEY).decode()}\n-----END PRIVATE KEY-----"
    whole = base64.b64encode(bundle.encode()).decode()
    assert redact(f"a {whole} b") == "a [secret] b"


def test_odd_rows_stay(odd_rows):
    assert redact_secrets(odd_rows).exceptAll(odd_rows).count() == 0
    assert redact_secrets(odd_rows.limit(0)).count() == 0
