"""Token counts, encoding and packing against the tokenizer libraries."""

import hashlib
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from laketrail.llm.packing import best_fit, byte_tokenizer, pack
from laketrail.llm.pieces import model_path
from laketrail.llm.sentencepiece_codec import codec, encode_documents, encoding_digests
from laketrail.llm.token_counts import count_tokens, counter

PIECES, BYTES = model_path("piece_bpe_32k.model"), model_path("byte_bpe_50k.tiktoken")
ALPHABET = "aaabbethinrs ▁  \n\t.,%é漢字0123ÀßABTHEx<s>|͸\x00😀"


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_file=PIECES)


@pytest.fixture(scope="module")
def strings():
    draw = random.Random(3)
    made = ["".join(draw.choices(ALPHABET, k=draw.randint(0, 60))) for _ in range(5_000)]
    return [*made, *(" " * n + "a" for n in range(40)), "a" * 3000, "aab" * 2000, "the" * 500, "<s></s><0x0A>", " ", ""]


def test_counts_and_ids_equal_the_library(library, strings):
    expected = library.encode(strings, num_threads=1)
    assert counter(PIECES).count(strings) == [len(i) for i in expected]
    for text, ids in zip(strings, expected, strict=True):
        assert codec(PIECES).encode(text) == ids
        assert codec(PIECES).decode(ids) == library.decode(ids)


def test_combinations_of_pieces(library):
    """Neighbouring pieces are what tests whether two may stand together."""
    draw, pieces = random.Random(5), list(counter(PIECES).words.id_of)
    strings = ["".join(draw.choices(pieces, k=3)) for _ in range(10_000)]
    expected = library.encode(strings, num_threads=1)
    assert [codec(PIECES).encode(s) for s in strings] == expected
    assert counter(PIECES).count(strings) == [len(i) for i in expected]


def test_tables_of_counts_and_digests(library, odd_documents, documents, no_documents):
    for docs in (odd_documents, documents):
        want_counts, want_digests = [], []
        for doc_id, text in docs.select("doc_id", "text").collect():
            ids = library.encode(text or "")
            digest = [hashlib.sha256(x.encode()).hexdigest() for x in (",".join(map(str, ids)), library.decode(ids))]
            want_counts.append((doc_id, len((text or "").encode()), len(ids), len(ids) > 4096))
            want_digests.append((doc_id, len(ids), *digest))
        assert sorted(map(tuple, count_tokens(docs, PIECES).collect()), key=str) == sorted(want_counts, key=str)
        assert sorted(map(tuple, encoding_digests(docs, PIECES).collect()), key=str) == sorted(want_digests, key=str)
    assert count_tokens(no_documents, PIECES).count() == encode_documents(no_documents, PIECES).count() == 0


def test_rank_file_tokenizer_equals_the_library(strings):
    library = Tokenizer.from_file(model_path("byte_bpe_50k.json"))
    texts = [*strings, "a <|endoftext|> b", "x" + " " * 1_200_000 + "a b", "\n" * 1_200_001 + "<|endoftext|>b"]
    for text, found in zip(texts, library.encode_batch(texts, add_special_tokens=False), strict=True):
        assert byte_tokenizer(BYTES).ids(text).tolist() == found.ids


def test_packing_holds_every_token_once(odd_documents, documents, no_documents):
    library = Tokenizer.from_file(model_path("byte_bpe_50k.json"))
    for docs, spare in ((odd_documents, 1), (documents.repartition(7), 1.01)):
        rows = pack(docs, BYTES).collect()
        pieces = {(r.doc_id, r.start, r.length, r.ids_crc32) for r in rows}
        for doc_id, text in docs.select("doc_id", "text").collect():
            ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 2], dtype="<u4")
            cuts = [0, *range(len(ids) % 1024 or 1024, len(ids) + 1, 1024)]
            assert all((doc_id, a, b - a, zlib.crc32(ids[a:b].tobytes())) in pieces for a, b in zip(cuts, cuts[1:]))
        sequences = defaultdict(list)
        for r in rows:
            sequences[r.sequence_id].append((r.offset, r.length))
        for parts in sequences.values():
            ends = np.cumsum([length for _, length in sorted(parts)])
            assert [offset for offset, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] <= 1024
        assert len(sequences) <= spare * -(-sum(r.length for r in rows) // 1024) + 1
    assert pack(no_documents, BYTES).count() == 0


def test_best_fit_takes_the_fullest_bin():
    bins, places = best_fit(np.array([6, 5, 4, 3, 2]), 10)
    assert bins[0] == bins[2] and bins[1] == bins[3] == bins[4]
    assert places.tolist() == [0, 0, 6, 5, 8]
