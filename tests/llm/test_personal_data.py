"""Identifiers against plain searches, and disclosing words in a small corpus. All data is made up for the tests."""

from __future__ import annotations

import math
import random
import re
import time

import regex

from loadshape.llm.personal_data import find_personal_data, identifiers_in, sanitise_documents, words_near


def luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def plain_search(text):
    found = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text):
        if all(int(part) <= 255 for part in m[0].split(".")):
            found.append(("ip", *m.span()))
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = re.sub(r"\D", "", m[0])
        if 13 <= len(digits) <= 19 and luhn(digits):
            found.append(("card", *m.span()))
    for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text):
        if 9 <= len(re.sub("[^0-9]", "", m[0])) <= 15:
            found.append(("phone", *m.span()))
    return sorted(found)


def test_equals_plain_search_on_random_mixtures():
    rng = random.Random(4)
    parts = ["a.b", "@", "x-1", ".", "com", "é", "10.0.0.1", "255", "256", "0012", "+1 (459) 555-7415", "+", "(", ")", "-", " ",
             "4111 1111 1111 1111", "4111111111111111", "7", "_%", "\n", "٣"]
    for _ in range(6000):
        text = "".join(rng.choices(parts, k=rng.randint(0, 12)))
        assert sorted(identifiers_in(text)) == plain_search(text), text


def test_words_that_go_with_one_identifier_are_found(spark):
    texts = [f"filler number {i} with the usual words of the house" for i in range(60)]
    texts += [f"please write {w} to Zebulon at zeb@example.org about the {w} house" for w in ("now", "soon", "later")]
    rows = find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert len(rows) == 63
    words = {texts[r.doc_id][s.start : s.end].lower() for r in rows for s in r.spans if s.kind == "term"}
    assert "zebulon" in words and not words & {"the", "house", "now", "filler"}
    assert all([s.kind for s in r.spans].count("email") == (r.doc_id >= 60) for r in rows)


def test_disclosing_words_are_marked_in_the_whole_text(spark):
    filler = "some more of the usual words of the house " * 20
    texts = [f"filler number {i} with the usual words of the house" for i in range(60)]
    texts += [f"please write {w} to Zebulon at zeb@example.org about the {w} house" for w in ("now", "soon", "later")]
    texts += [f"Dear Zebulon, {filler} ZEBULON! {filler} zeb@example.org", f"Dear Zebulon, {filler}"]
    rows = find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    terms = {r.doc_id: sorted(texts[r.doc_id][s.start : s.end] for s in r.spans if s.kind == "term") for r in rows}
    assert terms[63] == ["ZEBULON", "Zebulon"] and terms[64] == []
    assert all("Zebulon" in terms[i] for i in (60, 61, 62))


def test_copies_disclose_nothing_new(spark):
    texts = ["mail Zebulon at zeb@example.org today"] * 5 + ["other words"] * 20
    rows = find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {s.kind for r in rows for s in r.spans} == {"email"}


def window_search(text):
    """(identifier, word, context) for whole words within 80 characters of an identifier, outside all identifiers."""
    spans = [span[1:] for span in plain_search(text)]
    for start, end in spans:
        low, high = max(0, start - 80), min(len(text), end + 80)
        for m in regex.finditer(r"\p{L}{3,}", text):
            inside = (m.start() > low or low == 0) and (m.end() < high or high == len(text))
            if inside and m.start() >= low and m.end() <= high and not any(a < m.end() and m.start() < b for a, b in spans):
                yield text[start:end], m[0].lower(), (text[low:start], text[end:high])


def letters(rng):
    """Made-up letters in which some names go with some addresses."""
    people = [(f"{name}@example.org", name) for name in ("zebulon", "quirina", "oswin")]
    for i in range(150):
        words = [rng.choice(["house", "garden", "letter", "street", "number", "evening"]) for _ in range(rng.randint(5, 50))]
        if i % 3 == 0:
            address, name = rng.choice(people)
            words[2:2] = [address, rng.choice([name, name, "nobody"]).title(), "10.0.0.7" if i % 2 else "of"]
        yield " ".join(words)


def test_words_near_identifiers_and_their_information(spark):
    texts = [*letters(random.Random(8))]
    near = {}
    for i, text in enumerate(texts):
        found = [*window_search(text)]
        assert sorted((w["identifier"], w["word"]) for w in words_near(text, identifiers_in(text))) == sorted(f[:2] for f in found)
        for identifier, word, context in found:
            near.setdefault(identifier, {}).setdefault(word, []).append((i, context))
    expected = set()
    for identifier, words in near.items():
        with_it = len({i for hits in words.values() for i, _ in hits})
        for word, hits in words.items():
            with_word = sum(word in regex.findall(r"\p{L}+", t.lower()) for t in texts)
            gained = math.log2(len({i for i, _ in hits}) * len(texts) / with_it / with_word)
            if len({c for _, c in hits}) >= 2 and gained >= 0.8 * math.log2(len(texts) / with_it) > 0:
                expected |= {(i, word) for i, text in enumerate(texts) if identifier in text and word in text.lower()}
    rows = find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    terms = {(r.doc_id, texts[r.doc_id][s.start : s.end].lower()) for r in rows for s in r.spans if s.kind == "term"}
    assert terms and terms == {(i, w) for i, w in expected if w in regex.sub(r"\S+@\S+", "", texts[i].lower())}


def test_long_lists_of_addresses_take_time_in_proportion():
    text = "".join(f"contact person{i}@example.org in the office\n" for i in range(20_000))
    start = time.perf_counter()
    assert len(words_near(text, identifiers_in(text))) > 20_000
    assert time.perf_counter() - start < 30


def test_sanitised_documents(spark):
    texts = [f"filler number {i} with the usual words of the house" for i in range(60)]
    texts += [f"please write {w} to Zebulon at zeb@example.org about the {w} house" for w in ("now", "soon", "later")]
    rows = [*enumerate(texts), (62, "ask Zebulon, but at 10.1.2.3"), (62, "ask Zebulon, but at 10.1.2.3"), (62, None), (None, "+1 (459) 555-7415")]
    clean = sanitise_documents(spark.createDataFrame(rows, "doc_id long, text string"))
    found = [r.text for r in clean.collect()]
    assert clean.columns == ["doc_id", "text"] and len(found) == len(rows)
    letters = [text for text in found if text and "[email]" in text]
    assert len(letters) == 3 and all("[term] at [email]" in t and "Zebulon" not in t and "house" in t for t in letters)
    assert all(text in found for text in texts[:60])
    assert found.count("ask Zebulon, but at [ip]") == 2 and None in found and "[phone]" in found


def test_odd_rows(odd_documents, odd_texts, no_documents):
    rows = {row.doc_id: sorted(map(tuple, row.spans)) for row in find_personal_data(odd_documents).collect()}
    assert rows == {i: plain_search(t or "") for i, t in enumerate(odd_texts)}
    assert find_personal_data(no_documents).count() == 0
