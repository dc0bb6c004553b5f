"""Personal data, secrets and licences against plain searches. All identifiers and keys are made up."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from regkit.llm import licenses, personal_data, secrets
from tests.llm.rows import ODD_ROWS, no_documents, odd_documents


def matches(pattern: str, text: str, accept=lambda m: True) -> list[tuple[int, int]]:
    return [m.span() for m in re.finditer(pattern, text) if accept(m)]


def digits(match: re.Match) -> str:
    return re.sub("[^0-9]", "", match[0])


def test_plain_identifiers_equal_a_plain_search():
    rng = random.Random(8)
    parts = ["a.b", "@", "x-1.org", "@@", " ", "1.2.3.4", ".5", "300.1.1.1", "0001.2.3.04", "4111 1111-1111 1111", "4111111111111111"]
    parts += ["+1 (415) 555-0100", "+", "--", "  7", "é", "_%", ".", "com"]
    for _ in range(5000):
        text = "".join(rng.choice(parts) for _ in range(rng.randint(1, 9)))
        want = {
            "email": matches(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text),
            "ip": matches(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text, lambda m: all(int(p) <= 255 for p in m[0].split("."))),
            "card": matches(r"[0-9]([\x20-]?[0-9])+", text, lambda m: 14 <= len(digits(m)) <= 19 and personal_data.passes_luhn(digits(m))),
            "phone": matches(r"\+[0-9][\x20().0-9-]+[0-9]", text, lambda m: 10 <= len(digits(m)) <= 15),
        }
        got = {kind: [(a, b) for a, k, b in personal_data.plain_spans(text) if personal_data.KINDS[k] == kind] for kind in want}
        assert got == want, text


@pytest.mark.parametrize(
    ("text", "kind", "found"),
    [
        ("write to jane [at] example (dot) org, please", "email", "jane [at] example (dot) org"),
        ("write to jane at example dot org now", "email", "jane at example dot org"),
        ("mail jаne@exаmple.org", "email", "jаne@exаmple.org"),
        ("call plus one four one five five five five zero one zero zero", "phone", "plus one four one five five five five zero one zero zero"),
        ("host one two seven dot zero dot zero dot one is up", "ip", "one two seven dot zero dot zero dot one"),
        ("４１１１１１１１１１１１１１１１", "card", "４１１１１１１１１１１１１１１１"),
    ],
)
def test_disguised_identifiers_are_mapped_back(text, kind, found):
    spans = [(personal_data.KINDS[k], text[a:b]) for a, k, b in personal_data.find_spans(text)]
    assert (kind, found) in spans


@pytest.mark.parametrize("address", ["jоhn.doe@example.com", "john[dot]doe@example.com", "john.doe@example.cоm", "john.doe@mail.exаmple.com"])
def test_partly_disguised_addresses_are_found_whole(address):
    text = f"Hi {address}, hello"
    assert (3, 0, 3 + len(address)) in personal_data.find_spans(text)
    assert set(personal_data.plain_spans(text)) <= set(personal_data.find_spans(text))
    assert personal_data.redact(text) == "Hi [EMAIL], hello"


def test_clean_texts_hold_no_identifier():
    for text in ("Meet me at noon. The dot on the i is one of two.", "почта и дом", "version 1.2.3 of 2024-01-01", "5 at 7"):
        assert personal_data.find_spans(text) == []


def test_redaction_leaves_the_rest():
    assert personal_data.redact("Hi a@b.co, +1 415 555 0100!") == "Hi [EMAIL], [PHONE]!"
    assert personal_data.redact("nothing here") == "nothing here"


def test_personal_data_of_odd_rows(spark):
    assert {r.spans for r in personal_data.add_personal_data(odd_documents(spark)).collect()} == {""}
    redacted = personal_data.redact_texts(odd_documents(spark))
    assert redacted.columns == odd_documents(spark).columns
    assert sorted(str(tuple(r)) for r in redacted.collect()) == sorted(map(str, ODD_ROWS))
    assert personal_data.redact_texts(no_documents(spark)).count() == 0


def test_known_forms_of_secrets_equal_a_plain_search(spark):
    rng = random.Random(9)
    parts = ["token", "TOKEN", "api_key", "apikey", "=", ": ", " ", '"', "'", "abc", "abcdef12", "0a1b2c3d4e5f", "AKIA", "ABCD1234EFGH5678", "é🙂"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randint(1, 12))) for _ in range(1500)]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    out = secrets.add_secrets(df).select("doc_id", secrets.span_text(F.col("form_spans")), secrets.span_text(F.col("spans"))).collect()
    assign = r"""(?:password|passwd|secret|[tT][oO][kK][eE][nN]|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    for doc_id, known, every in out:
        text = texts[doc_id]
        want = [(a, 0, b) for a, b in matches(assign, text, lambda m: len(m[1]) >= 6)]
        want += [(a, 1, b) for a, b in matches(r"AKIA[A-Z0-9]+", text, lambda m: len(m[0]) >= 20)]
        want += [(a, 2, b) for a, b in matches(r"[0-9a-f]+", text, lambda m: len(m[0]) >= 24)]
        assert known == ",".join(f"{('assign', 'access', 'hex')[k]}:{a}:{b}" for a, k, b in sorted(want)), text
        assert set(filter(None, known.split(","))) <= set(every.split(","))


def test_random_strings_are_found_and_harmless_ones_are_not(spark):
    rows = [
        (1, "key kX9vQ2mZ7pL4sR8tW1yB6nC3 end", "entropy:4:28"),
        (2, "see example9vQ2mZ7pL4sR8tW1yB6nC3 end", ""),
        (3, "zzzzzzzzzzzzzzzzzzzzzzzzzzzzzzz1", ""),
        (4, "open /srv/Data7/Part1/File2/xK3/mQ9", ""),
        (5, "averyveryverylongwordwithoutanydigits", ""),
        (6, "AZURE_STORAGE_ACCOUNT_CONNECTION_KEY=kX9vQ2mZ7pL4sR8tW1yB6nC3", "entropy:0:61"),
    ]
    out = secrets.add_secrets(spark.createDataFrame([r[:2] for r in rows], "doc_id bigint, text string"))
    assert {r[0]: r[1] for r in out.select("doc_id", secrets.span_text(F.col("spans"))).collect()} == {r[0]: r[2] for r in rows}


def test_slashes_and_harmless_parts_excuse_no_random_string(spark):
    """Keys as base64 gives them, made up for the test, also in addresses and beside placeholders."""
    rng = random.Random(14)
    digits = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"
    keys = ["".join(rng.choice(digits) for _ in range(size)) for size in (40, 86, 172, 344, 20_000) for _ in range(40 if size < 999 else 2)]
    keys += ["https://hooks.test/services/T0AB1CD2E/B0FG3HI4J/kX9vQ2mZ7pL4sR8tW1yB6nC3", "sample_key=kX9vQ2mZ7pL4sR8tW1yB6nC3"]
    harmless = ["/usr/lib/python3/dist-packages/SomeThing2/core-utils", "/2024/05/10-ways-to-sleep-better-in-a-tent/", "/ab1" * 9, "/data/" + "ab-" * 40_000 + "7"]
    df = spark.createDataFrame(list(enumerate(keys + harmless)), "doc_id bigint, text string")
    found = {r.doc_id for r in secrets.add_secrets(df).where(F.size("spans") > 0).collect()}
    assert found == set(range(len(keys)))


def test_window_entropy_equals_a_direct_count(spark):
    from collections import Counter
    from math import log2

    rng = random.Random(10)
    values = ["".join(rng.choice("abcdeF12") for _ in range(rng.randint(20, 60))) for _ in range(60)]
    df = spark.createDataFrame([(v,) for v in values], "v string").select("v", secrets.window_entropy(F.col("v")))
    for value, got in df.collect():
        windows = [Counter(value[i : i + 20]).values() for i in range(len(value) - 19)]
        assert abs(got - max(-sum(c / 20 * log2(c / 20) for c in counts) for counts in windows)) < 1e-9


def test_secrets_of_odd_rows(spark):
    assert {len(r.spans) for r in secrets.add_secrets(odd_documents(spark)).collect()} == {0}
    assert secrets.add_secrets(no_documents(spark)).count() == 0


def test_phrases_equal_a_plain_search():
    rng = random.Random(11)
    scanner = licenses.LicenseScanner()
    parts = "GNU gnu general public license License, apache mit cc by cc-by the software is provided foo é1 |".split()
    for _ in range(3000):
        text = " ".join(rng.choice(parts) for _ in range(rng.randint(0, 14)))
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.lower())
        want = []
        for phrase in licenses.PHRASES:
            size = len(phrase.split())
            want += [i for i in range(len(words)) if words[i : i + size] == phrase.split()]
        found = scanner.scan(text)
        assert (found["n_words"], [at for at, _ in found["places"]]) == (len(words), sorted(want)), text


def test_edited_notices_are_named():
    scanner = licenses.LicenseScanner()
    for name, notice in licenses.NOTICES.items():
        words = notice.split()
        edited = " ".join(["Foo bar."] + words[: len(words) // 3] + ["really"] + words[len(words) // 3 :] + ["the end"])
        assert name in scanner.scan(edited)["notice_labels"], name
    plain = scanner.scan("You may use this software for any purpose, and the cat sat on the mat with the above notice.")
    assert plain["notice_labels"] == [] and plain["score"] < 0.5


@pytest.mark.parametrize(
    ("terms", "label"),
    [
        ("Attribution 4.0 International", "cc-by"),
        ("Attribution-ShareAlike 4.0 International", "cc-by-sa"),
        ("Attribution-NonCommercial 4.0 International", "cc-by-nc"),
        ("Attribution-NonCommercial-NoDerivatives 4.0 International", "cc-by-nc-nd"),
        ("Attribution 3.0 Unported", "cc-by"),
        ("Attribution-NoDerivs 3.0 Unported", "cc-by-nd"),
        ("Attribution-NonCommercial-ShareAlike 3.0 Unported", "cc-by-nc-sa"),
        ("Attribution-NonCommercial-NoDerivs 2.5 Generic", "cc-by-nc-nd"),
    ],
)
def test_a_notice_has_only_its_own_label(terms, label):
    notice = f"This work is licensed under a Creative Commons {terms} License."
    assert licenses.LicenseScanner().scan(notice)["notice_labels"] == [label]
    both = f"{notice} {'other words ' * 20} {licenses.NOTICES['mit']}"
    assert licenses.LicenseScanner().scan(both)["notice_labels"] == sorted([label, "mit"])


def test_licenses_of_odd_rows(spark):
    out = licenses.add_licenses(odd_documents(spark)).collect()
    assert len(out) == len(ODD_ROWS) and {tuple(r.labels) for r in out} == {()}
    assert {r.first_word for r in out} == {None} and {r.score for r in out} == {0.0}
    assert licenses.add_licenses(no_documents(spark)).count() == 0


def test_ordinary_sentences_are_no_addresses():
    sentences = ["Look at the dot on the page.", "We met at noon dot in hand.", "Aim at a dot so small.", "He was at work dot it was late."]
    assert [personal_data.redact(text) for text in sentences] == sentences
    # Made-up addresses.
    hidden = ["anna at example dot com", "john dot doe at mail dot example dot org", "anna [at] example [dot] cloud", "anna@example dot net"]
    assert {personal_data.redact(f"Write to {text} today") for text in hidden} == {"Write to [EMAIL] today"}
