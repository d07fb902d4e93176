"""Token counts, piece codec, fingerprints and personal data against libraries and plain Python."""

from __future__ import annotations

import os
import random
import re
from itertools import permutations
from pathlib import Path

import pytest
import sentencepiece
import xxhash
from tokenizers import Tokenizer

from leadledger.llm.personal_data import find_personal_data, find_spans, mask_personal_data, strict_spans
from leadledger.llm.quality_classifier import classify_quality, votes_on
from leadledger.llm.sentencepiece_codec import PieceCodec
from leadledger.llm.simhash_dedup import near_duplicate_groups, text_fingerprint
from leadledger.llm.tables import read_table
from leadledger.llm.token_counts import TokenCounter, count_tokens

#: Made-up texts: random strings over characters that tokenizers and patterns treat apart.
_ALPHABET = "abestmdrvle' 12é́!$Σς▁\n\t中𓀀@.-+()"
DOCS = "doc_id long, text string, spans string"


def _texts(count: int, seed: int = 5) -> list[str]:
    draw = random.Random(seed)
    return ["".join(draw.choice(_ALPHABET) for _ in range(draw.randint(0, 60))) for _ in range(count)]


@pytest.fixture(scope="module")
def tokenizers_dir() -> Path:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR names no folder of tokenizer files")
    return Path(folder)


def test_token_counts_equal_the_library(tokenizers_dir):
    definition = (tokenizers_dir / "word_bpe_49k.json").read_text()
    texts = [*_texts(3000), "", "it's 'stuff 're'rest 'r", "a" * 2000, "<|endoftext|>x <|endoftext", "'l"]
    expected = [len(e.ids) for e in Tokenizer.from_str(definition).encode_batch(texts, add_special_tokens=False)]
    assert TokenCounter(definition).count(texts).tolist() == expected


def test_token_count_table(spark, tokenizers_dir):
    definition = (tokenizers_dir / "word_bpe_49k.json").read_text()
    docs = spark.createDataFrame([(1, None, "x"), (2, "é b", "x"), (2, "é b", "x")], DOCS)
    rows = count_tokens(docs, definition, limit=1).collect()
    assert sorted(map(tuple, rows)) == [(1, 0, 0, False), (2, 4, 2, True), (2, 4, 2, True)]
    assert count_tokens(docs.limit(0), definition).count() == 0


def test_piece_ids_and_decoding_equal_the_library(tokenizers_dir):
    model = (tokenizers_dir / "piece_bpe_32k.model").read_bytes()
    library, codec = sentencepiece.SentencePieceProcessor(model_proto=model), PieceCodec(model)
    texts = [*_texts(3000), "", " ", "  a  b ", "x" * 3000, "<s> <0x41>"]
    expected = library.encode(texts)
    encoded = codec.encode_all(texts)
    assert [e.ids for e in encoded] == [",".join(map(str, ids)) for ids in expected]
    assert [e.decoded for e in encoded] == library.decode(expected)
    assert codec.disagreements == 0


def _plain_fingerprint(text: str) -> int:
    words = re.findall(rb"[^\x20\x09-\x0D]+", text.encode().lower())
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_fingerprints_and_groups(spark):
    texts = [*_texts(200), "", "One two", "one\ttwo "]
    assert [text_fingerprint(t) % (1 << 64) for t in texts] == [_plain_fingerprint(t) for t in texts]
    rows = [(7, "a b c d", None), (3, "A b  c d", None), (9, None, None), (8, " ", None), (5, "other words here", None)]
    groups = near_duplicate_groups(spark.createDataFrame(rows, DOCS))
    assert {r.doc_id: r.component_id for r in groups.collect()} == {3: 3, 7: 3, 8: 8, 9: 8, 5: 5}


def test_documents_without_id_link_others(spark):
    draw = random.Random(2)
    start = " ".join(draw.choice(["river", "market", "bread", "walk", "green", "hill"]) + str(draw.randint(0, 99)) for _ in range(300))
    texts = {text_fingerprint(t): t for t in (f"{start} end{i}" for i in range(60))}
    apart = lambda a, b: ((a ^ b) % (1 << 64)).bit_count()
    first, between, last = next((a, b, c) for a, b, c in permutations(texts, 3)
                                if apart(a, b) <= 2 and apart(b, c) <= 2 < apart(a, c))
    rows = [(5, texts[first], None), (None, texts[between], None), (9, texts[last], None), (None, "on its own here", None)]
    groups = near_duplicate_groups(spark.createDataFrame(rows, DOCS)).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in groups) == [(0, 0), (0, 5), (5, 5), (9, 5)]


PATTERNS = (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]")


def _plain_spans(text: str) -> list[tuple[int, int, int]]:
    def luhn(digits: str) -> bool:
        twice = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
        return sum(d // 10 + d % 10 for d in twice) % 10 == 0

    valid = (lambda t, d: True, lambda t, d: all(int(p) <= 255 for p in t.split(".")),
             lambda t, d: 16 <= len(d) <= 19 and luhn(d), lambda t, d: 8 <= len(d) <= 15)
    return [(kind, *m.span()) for kind, pattern in enumerate(PATTERNS) for m in re.finditer(pattern, text)
            if valid[kind](m[0], re.sub("[^0-9]", "", m[0]))]


def test_strict_spans_equal_the_plain_patterns():
    draw = random.Random(4)
    for alphabet in ("a1@.-b+ 2", "0123456789.- +()", "1. 2", "a@.b@@.-é"):
        for _ in range(3000):
            text = "".join(draw.choice(alphabet) for _ in range(draw.randint(0, 40)))
            assert strict_spans(text) == _plain_spans(text)


def test_announcing_words_of_four_languages_count():
    # Made-up numbers.
    announced = ["my phone 55501234", "Meine Telefonnummer: 55501234", "Appelez le téléphone 55501234", "Mi teléfono móvil es 55501234",
                 "KONTONUMMER 55501234", "Contraseña 55501234"]
    plain = ["in total 55501234 people", "insgesamt 55501234 Leute", "en tout 55501234 personnes", "en total 55501234 casas"]
    known = lambda text: [votes[1] for _, _, _, votes in find_spans(text)]
    assert [known(t) for t in announced] == [["1"]] * len(announced)
    assert [known(t) for t in plain] == [["0"]] * len(plain)


def test_personal_data_is_found_and_masked(spark):
    # Names, numbers and the key are made up for the test.
    rows = [(1, "write to ann@mail.example.com now", "x"), (2, None, "x"), (3, "plain words only", "x"),
            (4, 'token = "4f9a8b7c6d5e4f3a2b1c" end', "x")]
    docs = spark.createDataFrame(rows, DOCS)
    found = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans] for r in find_personal_data(docs).collect()}
    assert found == {1: [(0, 9, 29)], 2: [], 3: [], 4: [(4, 9, 29)]}
    masked = {r.doc_id: r.text for r in mask_personal_data(docs).collect()}
    assert masked == {1: "write to <email> now", 2: None, 3: "plain words only", 4: 'token = "<secret>" end'}


def test_national_numbers_and_parts_of_joined_ones_are_masked(spark):
    # All numbers and the keys are made up for the test.
    texts = {"ring +1 (826) 555-4081 190.137.223.204 today": "ring <number> <ip> today",
             "ring +1 (826) 555-4081 today": "ring <phone> today", "or (826) 555-4081 then": "or <number> then",
             "ssn 078-05-1120 was": "ssn <number> was", "passport X12345678 was": "passport <number> was",
             "on 2024-01-15 12:30 we": "on 2024-01-15 12:30 we", "sold 1 000 000 units": "sold 1 000 000 units"}
    rows = [(i, t, None) for i, t in enumerate(texts)]
    rows += [(100 + i, f'token = "4f9a8b7c6d5e4f3a2b{i}c" and 98079157628044{i} units', None) for i in range(10, 40)]
    masked = {r.doc_id: r.text for r in mask_personal_data(spark.createDataFrame(rows, DOCS)).collect()}
    assert [masked[i] for i in range(len(texts))] == list(texts.values())


def test_quality_agrees_with_labels(spark, small_tables):
    folder = str(Path(small_tables).with_name("sf0.1"))
    labels = read_table(spark, folder, "labels")
    scored = classify_quality(read_table(spark, folder, "documents")).join(labels, "doc_id").toPandas()
    assert (scored["keep"] == (scored["quality"] == 1)).mean() > 0.98


def test_clean_texts_without_case_and_long_ones_raise_no_alarm(spark):
    draw = random.Random(8)
    # Made-up words of Hebrew letters, with an abbreviation in capitals.
    words = ["".join(draw.choice("אבגדהוזחטיכלמנסעפצקרשת") for _ in range(draw.randint(2, 7))) for _ in range(900)]
    texts = [" ".join([*draw.choices(words, k=80), "USB"]) for _ in range(60)]
    assert not any("1" in votes_on(t) for t in texts)
    docs = spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], DOCS)
    assert classify_quality(docs).where("keep").count() == len(texts)
    # As in books, few words are frequent and many are rare.
    ranks = range(1, 20_001)
    book = " ".join(draw.choices([f"w{'abcdefghij'[r % 10]}{r if r > 99 else ''}" for r in ranks],
                                 [1 / r for r in ranks], k=300_000))
    assert votes_on(book)[-1] == "0"
    assert votes_on("the same old line " * 50_000)[-1] == "1"
