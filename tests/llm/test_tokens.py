"""Tokenizing, counting and packing against the tokenizer libraries."""

import os
import random
import sys
import zlib
from collections import defaultdict

import numpy as np
import pytest

from shoreflow.llm import packing, sentencepiece_codec, token_counts
from shoreflow.llm.tokenizers import HashedWordIds, joined, tokenizer_path

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the tokenizer files that TOKENIZER_DIR names")


def read(name):
    with open(tokenizer_path(name), "rb") as file:
        return file.read()


def test_edited_counts_equal_counting_anew():
    count = token_counts._counter(read("byte_bpe_50k.tiktoken"))
    random.seed(4)
    parts = [" ", "  ", "\n", "a", "Bc ", " d", "\x1c", "'s", "1", "é", ".", "two words"]
    for size in (0, 1, 400, 4000):
        text = token_counts.CountedText.of("".join(random.choices(parts, k=size)), count)
        for _ in range(60):
            start = random.randrange(len(text.text) + 1)
            text.edit((start, start + random.choice([0, 1, 40, 900]), "".join(random.choices(parts, k=random.choice([0, 1, 5, 3000])))))
            assert text.tree.tokens == count(text.text) and text.tree.sums[1, 0] == len(text.text)


def test_edits_made_together_equal_edits_one_by_one():
    count = token_counts._counter(read("byte_bpe_50k.tiktoken"))
    random.seed(7)
    parts = [" ", "\n", "a", "Bc ", " d", "'s", "1", "é", "two words"]
    for _ in range(150):
        text = token_counts.CountedText.of("".join(random.choices(parts, k=random.choice([0, 3, 900, 6000]))), count)
        for _ in range(3):
            size, edits = len(text.text), []
            places = sorted((random.randrange(size + 2) for _ in range(2 * random.choice([1, 3, 40]))), reverse=True)
            for end, start in zip(places[::2], places[1::2]):
                edits.append((start, random.choice([start, end]), "".join(random.choices(parts, k=random.choice([0, 0, 2, 600])))))
            want = text.text
            for start, end, new in edits:
                want = want[:start] + new + want[end:]
            text.edit_in_turn(edits)
            assert text.text == want and text.tree.tokens == count(want) and text.tree.sums[1, 0] == len(want)


def test_many_edits_encode_the_text_at_most_once():
    count = token_counts._counter(read("byte_bpe_50k.tiktoken"))
    text = "".join(f"line {i} of many\nthe same line each time\n" for i in range(40_000))
    counted = token_counts.CountedText.of(text, count)
    counted.edit_in_turn(token_counts.repeated_line_edits(text))
    assert "".join(counted.text.splitlines()).count("the same") == 1 and counted.encoded <= len(text) and counted.tree.tokens == count(counted.text)


def test_an_edit_encodes_only_its_surroundings(spark):
    text = "first line\n" + "some other words here\n" * 1 + "filler text goes on " * 5000 + "\nfirst line"
    docs = spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string")
    rows = {r.doc_id: r for r in token_counts.recount(token_counts.token_trees(docs), token_counts.repeated_line_edits).collect()}
    assert rows[1].text == text[:-len("\nfirst line")]
    assert 0 < rows[1].n_encoded < 3000 and rows[1].n_tokens < rows[1].n_before
    assert (rows[2].text, rows[2].n_tokens, rows[2].n_encoded) == (None, 0, 0)


def test_sentencepiece_ids_equal_the_library_and_decode_to_the_text(spark, odd_documents):
    from sentencepiece import SentencePieceProcessor

    library = SentencePieceProcessor(model_file=tokenizer_path("piece_bpe_32k.model"))
    random.seed(6)
    texts = ["".join(random.choices("ab tThe ein  ing1\n.é漢", k=60)) for _ in range(300)] + [" ", " a ", "x" * 600, "a  b", "\U0001F600"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").union(odd_documents.select("doc_id", "text"))
    rows = sentencepiece_codec.decode(sentencepiece_codec.encode(docs)).collect()
    assert len(rows) == docs.count()
    for r in rows:
        assert r.ids == library.encode(r.text or "") and r.decoded == (r.text or "")


def test_unigram_models_use_the_best_path():
    model_pb2 = pytest.importorskip("sentencepiece.sentencepiece_model_pb2")
    proto = model_pb2.ModelProto()
    proto.trainer_spec.model_type = 1
    proto.normalizer_spec.name = "identity"
    proto.normalizer_spec.remove_extra_whitespaces = False
    pieces = ["▁", "a", "b", "ab", "▁a", "ba", "bab", "▁ab", "c", "abc", "cab"]
    for piece, score, kind in [("<unk>", 0, 2), ("<s>", 0, 3), ("</s>", 0, 3)] + [(p, -(i + 1) / 3, 1) for i, p in enumerate(pieces)]:
        proto.pieces.add(piece=piece, score=score, type=kind)
    found = sentencepiece_codec.Pieces(proto.SerializeToString())
    random.seed(8)
    words = ["".join(random.choices("abcabcx", k=random.randrange(1, 12))) for _ in range(500)]
    ids, sizes = found.encode(words, unigram=True)
    for word, own in zip(words, np.split(ids, np.cumsum(sizes)[:-1])):
        assert own.tolist() == found.processor.encode(word)


def test_words_encoded_together_equal_the_tokenizer():
    from tokenizers import Tokenizer

    encode, library = packing._encoder(read("word_bpe_49k.json")), Tokenizer.from_file(tokenizer_path("word_bpe_49k.json"))
    texts = ["", " ", "ab, ab. Ab!! ,, . ", "x<|endoftext|>y <|ENDOFTEXT|>", "it's 12ab a1, é, É. J̌, a_. ", "Σας ΣΑΣ. İ, 漢字", "q.\n\tz"]
    ids, counts = encode([packing.split_words(t) for t in texts])
    want, sizes = joined(e.ids for e in library.encode_batch(texts, add_special_tokens=False))
    assert counts.tolist() == sizes.tolist() and ids.tolist() == want.tolist()


def test_every_letter_gets_the_ids_of_the_tokenizer():
    from tokenizers import Tokenizer

    encode, library = packing._encoder(read("word_bpe_49k.json")), Tokenizer.from_file(tokenizer_path("word_bpe_49k.json"))
    letters = [chr(c) for c in range(sys.maxunicode + 1) if chr(c).isalpha()]
    texts = ["İstanbul is a city", "सड़क here", "सड\u093cक", *letters, *(f"a{c}b, {c}." for c in letters)]
    ids, counts = encode([packing.split_words(t) for t in texts])
    want, sizes = joined(e.ids for e in library.encode_batch(texts, add_special_tokens=False))
    assert counts.tolist() == sizes.tolist() and ids.tolist() == want.tolist()


def test_marks_after_letters_that_end_in_a_mark_stay_with_them():
    from tokenizers import Tokenizer

    encode, library = packing._encoder(read("word_bpe_49k.json")), Tokenizer.from_file(tokenizer_path("word_bpe_49k.json"))
    texts = ["\u0958, a", "\u0130. a", "\u00e9, a. b"]
    ids, counts = encode([packing.split_words(t) for t in texts])
    want, sizes = joined(e.ids for e in library.encode_batch(texts, add_special_tokens=False))
    assert counts.tolist() == sizes.tolist() and ids.tolist() == want.tolist()


def test_words_of_whole_texts_are_encoded_once():
    asked = []

    def encode(words):
        asked.extend(words)
        return joined([ord(c) for c in word] for word in words)

    ids = HashedWordIds(encode, limit=1000)
    for texts in (["b\ta é b", "", " a\n"], ["é c", "a"], [" ".join(map(str, range(100, 200)))], ["a b"]):
        want, sizes = joined([ord(c) for c in "".join(text.split())] for text in texts)
        found, counts = ids(texts)
        assert found.tolist() == want.tolist() and counts.tolist() == sizes.tolist()
    assert asked == ["b", "a", "é", "c", *map(str, range(100, 200)), "a", "b"]  # the full table starts afresh


def test_small_partitions_share_windows(spark):
    docs = spark.range(400).selectExpr("id as doc_id", "repeat('word ', 200 + int(id * 37 % 900)) as text").repartition(80)
    sequences = packing.pack(docs).groupBy("sequence_id").agg({"length": "sum"}).collect()
    assert sum(r[1] for r in sequences) > 0.95 * 4096 * len(sequences)


def test_differencing_fills_windows_evenly():
    sizes = np.random.default_rng(3).integers(1, 4097, 400)
    part = packing.share_out(sizes)
    loads = np.bincount(part, sizes)
    assert loads.max() <= 4096 and loads.mean() > 0.93 * 4096
    assert packing.share_out(np.array([4096, 4096, 1])).tolist() != [0, 0, 0]


def test_packed_pieces_hold_every_id_once(spark, odd_documents, no_documents):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(tokenizer_path("word_bpe_49k.json"))
    docs = odd_documents.dropDuplicates(["doc_id"])
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in packing.pack(docs).collect():
        assert len(r.ids) == 4 * r.length
        pieces[r.doc_id].append((r.start, bytes(r.ids), r.doc_tokens))
        sequences[r.sequence_id].append((r.offset, r.length))
    for r in docs.collect():
        ids = np.array([*library.encode(r.text or "", add_special_tokens=False).ids, 2], "<u4")
        own = sorted(pieces[r.doc_id])
        assert zlib.crc32(b"".join(p[1] for p in own)) == zlib.crc32(ids.tobytes()) and {p[2] for p in own} == {len(ids)}
    for places in sequences.values():
        ends = np.cumsum([length for _, length in sorted(places)])
        assert [offset for offset, _ in sorted(places)] == [0, *ends[:-1]] and ends[-1] <= 4096
    assert packing.pack(no_documents).count() == 0
