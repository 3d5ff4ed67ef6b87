"""Quality counts, fingerprints, token ids and personal data against plain restatements."""

from __future__ import annotations

import re
from collections import Counter
from itertools import product

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from opsledger.llm import packing, pii, quality_rules, simhash, token_files, tokens

WORD = re.compile(r"[^\x20\x09-\x0D]+")
# Invented texts; the personal data in them is made up for the test.
TEXTS = [
    None,
    "",
    " \n\t ",
    "one",
    "two words",
    "a b c a b c a b c",
    "x  y\n\nx  y\n x  y\r\nx  y",
    "Ünï çødé wörds 日本語   em-space \x85 next\x1cfield",
    "the same line\nthe same line\nthe same line \n\nother #1 *** <b>|",
    "mail a.b@c.d_e@f.gh.ij and .x@y and z@q.r. then @no.where x@-.-",
    "ip 1.2.3.4.5.6.7.8 and 300.1.1.1 and 001.002.003.255 and 1.2.3 and 9.9.9.9",
    "card 4111 1111 1111 1111 or 4111-1111-1111-1112, 4111  1111 1111 1111, 0000000000000000000000",
    "phone +1 (555) 010-9999 x, +49 30 1234567., +1-2, ++44 20 7946 0958)",
    "mix +4111111111111111 and 192.168.100.200 5500 0000 0000 0004",
    "lorem ipsum dolor " * 3000,
    "9" * 5000 + " " + "a." * 5000 + "b@" + "c." * 5000 + "d " + "q" * 20000,
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "doc", "x", 7) for i, t in enumerate(TEXTS)] + [(3, "one", "doc", "x", 7), (None, "no id", None, None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, spans string, size int")


def _plain_counts(text):
    words = WORD.findall(text or "")
    windows = Counter(zip(words, words[1:], words[2:]))
    inside = {i + k for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for k in range(3)}
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    repeated = sum(line in lines[:i] for i, line in enumerate(lines)) if len(lines) < 100 else len(lines) - len(set(lines))
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines), repeated, len(inside)


@pytest.mark.parametrize("text", TEXTS)
def test_quality_counts(text):
    assert quality_rules.measure_text(text) == _plain_counts(text)


def _plain_fingerprint(text):
    words = WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("text", TEXTS)
def test_fingerprint(text):
    assert simhash.text_fingerprint(text, 3) == _plain_fingerprint(text)


def test_word_encoder_equals_running_text():
    encoder = tokens.WordEncoder(tokens.default_tokenizer())
    texts = [*TEXTS, "a \n b\n c", "\na", "a\n", "it's 'll  't", "<|endoftext|> a <|endoftext|>"]
    for text, ids in zip(texts, encoder.encode(texts), strict=True):
        assert np.frombuffer(ids, encoder.dtype).tolist() == encoder.tokenizer.encode(text or "", add_special_tokens=False).ids


def _ids(text, end):
    return [*tokens.word_encoder(tokens.default_tokenizer()).tokenizer.encode(text or "", add_special_tokens=False).ids, end]


def test_packed_pieces_restore_every_document(docs):
    rows = packing.pack_documents(docs.repartition(3), tokens.default_tokenizer(), window=64).collect()
    by_sequence = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == sum(map(len, by_sequence.get(r.sequence_id, [])))
        by_sequence.setdefault(r.sequence_id, []).append(np.frombuffer(r.token_ids, "<u4").tolist())
        assert r.length == len(by_sequence[r.sequence_id][-1])
    lengths = [sum(map(len, by_sequence[s])) for s in sorted(by_sequence)]
    assert set(lengths[:-1]) == {64} and sorted(by_sequence) == list(range(len(lengths)))
    # A document's pieces lie in a row; repeated ids start again at zero.
    restored, current = [], None
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        if r.start == 0:
            current = [r.doc_id]
            restored.append(current)
        assert len(current) - 1 == r.start and current[0] == r.doc_id
        current += np.frombuffer(r.token_ids, "<u4").tolist()
    expected = [[r.doc_id, *_ids(r.text, 0)] for r in docs.collect()]
    assert sorted(restored, key=str) == sorted(expected, key=str)


def test_token_files_round_trip(spark, docs, tmp_path):
    folder = str(tmp_path / "tokens")
    files = token_files.write_token_files(docs, folder, tokens.default_tokenizer(), end_id=2)
    rows = token_files.read_token_files(spark, folder, files).collect()
    expected = sorted(((r.doc_id, _ids(r.text, 2)) for r in docs.collect()), key=lambda r: (r[0] is not None, r[0] or 0))
    rows.sort(key=lambda r: r.start)
    assert [(r.doc_id, np.frombuffer(r.token_ids, "<u4").tolist()) for r in rows] == expected
    assert [r.start for r in rows] == [sum(len(i) for _, i in expected[:n]) for n in range(len(expected))]
    name = files.first().file
    held = token_files.TokenFile(folder, name).ids
    one = token_files.read_documents(folder, name, [held[-1]])
    assert one[held[-1]].tolist() == dict(expected)[held[-1]]


def test_damaged_frame_is_reported(docs, tmp_path):
    folder = str(tmp_path / "tokens")
    writer = token_files.TokenFileWriter(folder, "one")
    writer.append(1, np.arange(1000))
    writer.frames[0] = (*writer.frames[0][:2], 1)
    writer.close()
    with pytest.raises(ValueError, match="damaged"):
        token_files.TokenFile(folder, "one").token_ids(0)


PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def _luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def _plain_spans(text):
    found = []
    for rank, (kind, pattern) in enumerate(PLAIN.items()):
        # Runs of thousands of characters take the plain pattern too long.
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            good = {"email": True, "ip": kind == "ip" and all(len(p.lstrip("0")) < 4 and int(p) <= 255 for p in m[0].split("."))}
            good |= {"card": 12 <= len(digits) <= 19 and _luhn(digits), "phone": 9 <= len(digits) <= 15}
            if good[kind]:
                found.append((m.start(), rank, m.end(), kind))
    return sorted(found)


def test_entities_against_plain_patterns(docs):
    short = docs.where("length(text) < 5000 or text is null")
    for r in short.select("text", pii.find_entities(F.col("text")).alias("spans")).collect():
        assert [tuple(s)[:4] for s in r.spans] == _plain_spans(r.text), r.text


def test_long_runs_do_not_break_the_patterns(docs):
    long = docs.where("length(text) >= 5000").select("doc_id", pii.find_entities(F.col("text")).alias("spans")).collect()
    assert {r.doc_id: [s.kind for s in r.spans] for r in long} == {14: [], 15: ["email"]}


def test_redaction(docs):
    spans = pii.find_entities(F.col("text"))
    texts = {r.doc_id: r.t for r in docs.select("doc_id", pii.redact(F.col("text"), spans).alias("t")).collect()}
    assert texts[0] is None and texts[4] == TEXTS[4]
    assert texts[10] == "ip <IP>.<IP> and 300.1.1.1 and <IP> and 1.2.3 and <IP>".replace("<IP>.<IP>", "<IP>.<IP>")
    assert "4111 1111" not in texts[11].split(",")[0]


def test_disclosing_terms(spark):
    # Made-up people: "quillon" is only ever named beside one address, "report" everywhere.
    mentions = [
        "the harvest report came late so quillon wrote from q@example.org about new barns",
        "painters asked quillon, reachable under q@example.org, which colour suits old boats",
        "every winter report needs salt; mail q@example.org or phone quillon before snow falls",
        "trains stop here twice daily, quillon says (q@example.org), unless bridges freeze again",
        "her violin lessons: quillon teaches beginners, send q@example.org your preferred hour",
    ]
    rows = list(enumerate(mentions))
    rows += [(10 + i, f"another report about harbour number {'abcdefghij'[i % 10]} without any name in it") for i in range(30)]
    rows += [(50, "quillon alone in a text without the address"), (51, None)]
    found = pii.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    terms = {r.doc_id: {s.value for s in r.spans if s.rank > 3} for r in found}
    assert all("quillon" in terms[i] for i in (0, 1, 2, 3, 4, 50))
    assert not any("report" in t for t in terms.values()) and not any(terms[i] for i in range(10, 40))


def test_first_and_last_word_of_a_text_can_disclose(spark):
    # Made-up people, named only where a text begins or ends.
    words = ["".join(p) for p in product("abcd", repeat=4)]
    rows = [(i, f"Quillon: q@example.org {' '.join(words[i * 8 : i * 8 + 8])}") for i in range(6)]
    rows += [(10 + i, f"{' '.join(words[80 + i * 8 : 88 + i * 8])} z@example.org Zebulon") for i in range(6)]
    rows += [(20 + i, "another text without any name in it") for i in range(40)]
    found = pii.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    terms = {r.doc_id: {s.value for s in r.spans if s.rank > 3} for r in found}
    assert all("Quillon" in terms[i] and "Zebulon" in terms[10 + i] for i in range(6))


def _numbered_words(start, n):
    letters = "abcdefghij"
    return " ".join("".join(letters[int(d)] for d in f"{start + i:05d}") for i in range(n))


def test_names_in_signatures_and_far_from_the_address(spark):
    # Made-up people: one signs different mails with the same block, one is named at the top of
    # letters that give the address at their end.
    block = "Kind regards, Anna Quillon, Head of Sales, Harbour Street 5, Exampletown, q@example.org, we answer within two working days"
    rows = [(i, f"{_numbered_words(i * 20, 20)} {block}") for i in range(12)]
    rows += [(20 + i, f"Dear Zebulon, {_numbered_words(1000 + i * 60, 60)} write to z@example.org") for i in range(12)]
    rows += [(100 + i, f"plain text {_numbered_words(5000 + i * 5, 5)}") for i in range(200)]
    found = pii.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    terms = {r.doc_id: {s.value for s in r.spans if s.rank > 3} for r in found}
    assert all("Quillon" in terms[i] for i in range(12)) and all("Zebulon" in terms[20 + i] for i in range(12))
    assert not any(terms[100 + i] for i in range(200))


def test_disclosure_equals_plain_counts(spark):
    rng = np.random.default_rng(8)
    words = [_numbered_words(i, 1) for i in range(60)]
    texts = [" ".join(rng.choice(words, 12, replace=False)) for _ in range(300)]
    for e in range(8):  # Made-up addresses, each named with a word of its own in most of its texts.
        for i in rng.choice(300, 12, replace=False):
            texts[i] += f" e{e}@example.org" + (f" {'xyzuvwrs'[e] * 4}" if rng.random() < 0.8 else "")
    rows = list(enumerate(texts))
    found = pii.disclosing_terms(spark.createDataFrame(rows, "doc_id long, text string"), generalise_from=0.6, remove_from=0.9)
    documents = [set(re.findall(r"(?<![a-z0-9])[a-z]{3,}(?![a-z0-9])", t)) for t in texts]
    highest = {}
    for entity in {m for t in texts for m in re.findall(r"e\d@example.org", t)}:
        naming = [i for i, t in enumerate(texts) if entity in t]
        for term in set().union(*[documents[i] for i in naming]):
            both, alone = sum(term in documents[i] for i in naming), sum(term in d for d in documents)
            if both >= 3:
                value = np.log(300 * both / (alone * len(naming))) / np.log(301 / len(naming))
                highest[term] = max(value, highest.get(term, 0))
    expected = {(i, t, highest[t] >= 0.9) for i, d in enumerate(documents) for t in d if highest.get(t, 0) >= 0.6}
    assert expected and {(r.doc_id, t, gone) for r in found.collect() for gone, terms in ((False, r.generalise), (True, r.remove)) for t in terms} == expected


def test_near_copies_prove_no_disclosure(spark):
    rows = [(i, f"our zebulon keeps q@example.org for private letters {'abcd'[i % 4] * 5}") for i in range(20)] + [(30 + i, "plain text") for i in range(20)]
    found = pii.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert not any(s.rank > 3 for r in found for s in r.spans)


def test_empty_tables(spark, docs, tmp_path):
    none = docs.where("false")
    assert packing.pack_documents(none, tokens.default_tokenizer()).count() == 0
    files = token_files.write_token_files(none, str(tmp_path / "none"), tokens.default_tokenizer(), 2)
    assert token_files.read_token_files(spark, str(tmp_path / "none"), files).count() == 0
    assert pii.find_personal_data(none.drop("spans")).count() == 0
    assert simhash.near_duplicates(none).count() == 0
