"""Secrets against plain searches with the same patterns. All credentials are made up for the tests."""

from __future__ import annotations

import random
import re
import zlib

from loadshape.llm.secret_scan import DIGITS, find_secrets, keyword_automaton, secrets_in


def plain_search(text):
    assign = re.compile(
        r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII
    )
    found = [("assign", *m.span()) for m in assign.finditer(text) if len(m[1]) >= 12]
    found += [("access", *m.span()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
    return sorted(found + [("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16])


def test_equals_plain_search_on_random_mixtures():
    rng = random.Random(3)
    parts = ["password", "PassWd", "secret", "toKen", "Key", "api_key", "ApiKey", "=", ":", " ", '"', "'", "AKIA", "akia",
             "ABCDEFGH12345678", "deadbeef00112233", "é", "İ", "short", "a+/b_c.d=e-f0", "\n"]
    automaton = keyword_automaton()
    for _ in range(4000):
        text = "".join(rng.choices(parts, k=rng.randint(0, 14)))
        assert sorted(secrets_in(text, automaton)) == plain_search(text), text


def test_embedded_checksums_are_validated():
    body = "Ab3" * 10
    value, digits = zlib.crc32(body.encode()), ""
    for _ in range(6):
        value, digit = divmod(value, 62)
        digits = DIGITS[digit] + digits
    good, bad = f"key ghp_{body}{digits}.", f"key ghp_{body}{digits[::-1]}."
    automaton = keyword_automaton()
    assert secrets_in(good, automaton) == [("checked", 4, 44)]
    assert secrets_in(bad, automaton) == []


def test_private_keys_as_they_are_found_in_files():
    # The key is made up: random characters in lines of 64.
    body = "\n".join("".join(random.Random(i).choices(DIGITS + "+/", k=64)) for i in range(6)) + "\nAbc="
    begin, end = "-----BEGIN RSA PRIVATE KEY-----\n", "\n-----END RSA PRIVATE KEY-----"
    headers = "Proc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,00\n\n"
    automaton = keyword_automaton()
    for key in (begin + body + end, (begin + body + end).replace("\n", "\\n"), begin + headers + body + end, begin + body[:200]):
        found = [span for span in secrets_in(f"key: {key}", automaton) if span[0] == "private_key"]
        assert found == [("private_key", 5, 5 + len(key))], key
    assert secrets_in("Write -----BEGIN PRIVATE KEY----- above the key and do not share it with others", automaton) == []


def test_odd_rows(odd_documents, odd_texts, no_documents):
    rows = {row.doc_id: [tuple(s) for s in row.spans] for row in find_secrets(odd_documents).collect()}
    assert {i: sorted(s) for i, s in rows.items()} == {i: plain_search(t or "") for i, t in enumerate(odd_texts)}
    assert find_secrets(no_documents).count() == 0
