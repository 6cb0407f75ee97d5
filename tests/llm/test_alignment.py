"""Token alignment against a plain version on small invented texts."""

import hashlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from marketfold.llm.alignment import align_tokenizers, coalesce, linked_pairs
from marketfold.llm.tokens import TextEncoder, tokenizer_file

TEXTS = [None, "", " ", "a", "The thouble edston, 12.5 km!", "it's  we'll   I'M ", "a\n b\t\tc\n\n", "<|endoftext|> <s> x</s>",
         "É é ﬁ Ａ 東京 🙂🙂 ſ", "has ▁ a mark", "the the the thouble", " leading", "x" * 3000, " " * 700 + "b", "　  a\x00b", "The thouble edston"]


def plain(texts):
    """Groups found by walking both token lists, and pairs counted in dictionaries."""
    import sentencepiece

    a_model = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    a_model.encode_special_tokens = True
    b_model = sentencepiece.SentencePieceProcessor(model_file=tokenizer_file("piece_bpe_32k.model"))
    docs, held = [], Counter()
    for text in texts:
        groups = []
        if text:
            encoded = a_model.encode(" " + text, add_special_tokens=False)
            # One token may be part of a character, so its bytes are counted from the vocabulary's stand-ins.
            a = [(i, len(t)) for i, t in zip(encoded.ids, encoded.tokens)]
            b = [(i, b_model.id_to_piece(i)) for i in b_model.encode(text)]
            b = [(i, bytes([int(p[3:5], 16)]) if b_model.is_byte(i) else p.replace("▁", " ").encode()) for i, p in b]
            if b"".join(p for _, p in b) == (" " + text).encode():
                b = [(i, len(p)) for i, p in b]
                while a:
                    group = ([], [])
                    at = [0, 0]
                    while not group[0] or at[0] != at[1]:
                        side = 0 if at[0] <= at[1] else 1
                        i, n = (a, b)[side].pop(0)
                        group[side].append(i)
                        at[side] += n
                    groups.append(group)
        links = Counter((i, j) for x, y in groups for i in x for j in y)
        held.update(links.keys())
        docs.append((groups, links))
    best = defaultdict(int)
    for (i, _), n in held.items():
        best[i] = max(best[i], n)
    rows = []
    for groups, links in docs:
        spelt = ";".join("|".join(",".join(map(str, side)) for side in g) for g in groups)
        rows.append((sum(len(g[0]) for g in groups), sum(len(g[1]) for g in groups), len(groups), links.total(),
                     sum(n for p, n in links.items() if held[p] == best[p[0]]), sum(n * held[p] for p, n in links.items()),
                     hashlib.sha256(spelt.encode()).hexdigest() if groups else ""))
    return rows


def test_alignment_matches_a_plain_version(spark):
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(TEXTS)], "doc_id long, text string, n_best int")
    found = align_tokenizers(docs.repartition(3), tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))
    assert [tuple(r)[1:] for r in found.orderBy("doc_id").collect()] == plain(TEXTS)


def test_alignment_of_repeated_rows_and_empty_tables(spark):
    align = lambda rows: align_tokenizers(spark.createDataFrame(rows, "doc_id long, text string"),
                                          tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))
    assert align([]).count() == 0
    assert align([(None, None), (None, "")]).drop("groups_sha256").distinct().collect() == [(None, 0, 0, 0, 0, 0, 0)]
    twice = align([(1, "the the"), (1, "the the")]).collect()
    assert len(twice) == 2 and twice[0] == twice[1] and twice[0].count_sum == 2 * twice[0].n_links


def test_groups_with_many_tokens_fold_repeated_ids():
    ids_a, ids_b = np.array([5] * 100_000 + [6]), np.array([7] * 100_000)
    zeros = lambda ids: np.zeros(len(ids), np.int64)
    _, pair, times = linked_pairs(zeros(ids_a), ids_a, zeros(ids_b), ids_b, 1)
    assert len(pair) == 2 and times.tolist() == [100_000 * 100_000, 100_000]


@pytest.mark.parametrize("start, end, groups", [([0, 2, 0, 3], [2, 5, 3, 5], [0, 0, 0, 0]), ([0, 2, 0, 2], [2, 5, 2, 5], [0, 1, 0, 1]), ([], [], [])])
def test_overlapping_intervals_coalesce(start, end, groups):
    assert coalesce(np.array(start, int), np.array(end, int)).tolist() == groups


def test_a_full_memory_of_words_changes_no_ids():
    text = " ".join(f"{a}{b}" for a in "abcdef" for b in ("at", "one", "ing"))
    encoder = TextEncoder(tokenizer_file("byte_bpe_50k.json"), cached=5)
    assert encoder.encode(text) == TextEncoder(tokenizer_file("byte_bpe_50k.json")).encode(text)
    assert len(encoder._rest) <= 5
