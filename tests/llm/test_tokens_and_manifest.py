"""Token counts, token alignment and the manifest against plain computations. All texts are made up for the tests."""

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.llm import manifest, postings, token_alignment, token_counts

TEXTS = [None, "", "a", "a", " lead", "tail  ", "a  b", "a   b", "x \n  y", "foo <|endoftext|> bar", "<s>hi</s>", "▁x", "\x00 \x00",
         "漢字 🎉 ok", "=-" * 3000, "É  é　ü.", "don't stop,now", "\t\n"]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(7)
    return TEXTS + ["".join(rng.choices(" \n\ta.'s1é \x85\x1c", k=rng.randint(1, 12))) for _ in range(300)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    """Extra columns carry names that the operators use themselves."""
    return spark.createDataFrame([(i, t, "x", 5) for i, t in enumerate(texts)], "doc_id long, text string, pretoken string, first int")


def tokenizer_file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_token_counts_match_the_tokenizer(docs, texts):
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    found = token_counts.count_tokens(docs, tokenizer_file("byte_bpe_50k.json")).collect()
    assert {r.doc_id: (r.n_bytes, r.n_tokens) for r in found} == {
        i: (len((t or "").encode()), len(plain.encode(t or "", add_special_tokens=False))) for i, t in enumerate(texts)
    }


def test_repeated_rows_are_counted_each_by_itself(spark):
    rows = spark.createDataFrame([(1, "one two"), (1, "one two"), (None, "one")], "doc_id long, text string")
    found = token_counts.count_tokens(rows, tokenizer_file("byte_bpe_50k.json")).collect()
    assert Counter((r.doc_id, r.n_tokens) for r in found) == {(1, 2): 2, (None, 1): 1}


def test_tokenizers_that_merge_across_words_are_refused():
    with pytest.raises(ValueError):
        token_counts.check_tokenizer(tokenizer_file("word_bpe_49k.json"))


def test_large_counts_take_several_entries():
    codes, rows, counts = np.array([0, 0, 3]), np.array([1, 2, 1]), np.array([5, 70_000, 1])
    starts, in_rows, times = postings.lists(codes, rows, counts)
    assert starts.tolist() == [0, 4]
    assert in_rows.to_pylist() == [[1, 2, 2, 2], [1]]
    assert times.to_pylist() == [[5, 32767, 32767, 4466], [1]]


def groups_by_brute_force(text, a, b):
    """The token ids of both sides between neighbouring common ends."""
    if not text:
        return []
    characters = {c: i for i, c in enumerate(a.vocabulary)}
    ids = (a.tokenizer.encode(" " + text, add_special_tokens=False).ids, b.encode(text))

    def piece(i):
        byte = re.fullmatch("<0x(..)>", b.id_to_piece(i))
        return bytes([int(byte[1], 16)]) if byte else b.id_to_piece(i).replace("▁", " ").encode()

    cut = ([bytes(characters[c] for c in a.tokenizer.id_to_token(i)) for i in ids[0]], [piece(i) for i in ids[1]])
    if not b"".join(cut[0]) == b"".join(cut[1]) == (" " + text).encode():
        return []
    ends = [np.cumsum([len(t) for t in side]).tolist() for side in cut]
    common, groups = sorted(set(ends[0]) & set(ends[1])), []
    for start, stop in zip([0, *common], common):
        groups.append([[i for i, end in zip(side, e) if start < end <= stop] for side, e in zip(ids, ends)])
    return groups


def test_alignment_matches_a_plain_one(docs, texts):
    import sentencepiece
    from tokenizers import Tokenizer

    class ByteLevel:
        tokenizer = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
        #: The characters that stand for bytes 0 to 255 in such a file.
        vocabulary = [chr(k) if k in {*range(33, 127), *range(161, 173), *range(174, 256)} else None for k in range(256)]

    spare = iter(range(256, 512))
    ByteLevel.vocabulary = [c or chr(next(spare)) for c in ByteLevel.vocabulary]
    ByteLevel.tokenizer.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=tokenizer_file("piece_bpe_32k.model"))
    groups = {i: groups_by_brute_force(t, ByteLevel, b) for i, t in enumerate(texts)}
    links = {i: [(x, y) for a_ids, b_ids in g for x in a_ids for y in b_ids] for i, g in groups.items()}
    count, best = Counter(link for found in links.values() for link in set(found)), defaultdict(int)
    for (x, _), n in count.items():
        best[x] = max(best[x], n)
    found = token_alignment.align_tokens(docs, tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))
    for r in found.collect():
        g, of = groups[r.doc_id], links[r.doc_id]
        written = ";".join("|".join(",".join(map(str, side)) for side in group) for group in g)
        assert (r.n_a, r.n_b, r.n_groups, r.n_links) == (sum(len(x) for x, _ in g), sum(len(y) for _, y in g), len(g), len(of))
        assert (r.n_best, r.count_sum) == (sum(count[x] == best[x[0]] for x in of), sum(count[x] for x in of))
        assert r.groups_sha256 == (hashlib.sha256(written.encode()).hexdigest() if g else "")


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def root_by_brute_force(nodes, fanout):
    while len(nodes) > 1:
        nodes = [sha(*nodes[k : k + fanout]) for k in range(0, len(nodes), fanout)]
    return nodes[0]


@pytest.mark.parametrize("fanout", [2, 16])
def test_manifest_proves_each_row(spark, fanout):
    rows = [(k, g, f"t{k}") for g, n in ((None, 1), ("a", 40), ("b", 3), ("é", 17)) for k in range(n)] + [(None, "b", "t"), (1, "b", "t1")]
    leaves = spark.createDataFrame(rows, "id long, host string, text string").select("*", manifest.row_digest(F.col("id"), F.col("text")).alias("leaf"))
    proven = manifest.with_proofs(leaves, "leaf", "host", "id", fanout)
    folded = manifest.folded(F.col("leaf"), F.col("proof")).alias("folded")
    found = proven.select("*", folded, manifest.folded(F.lit("0"), F.col("proof")).alias("other")).collect()
    groups = defaultdict(list)
    for r in sorted(leaves.collect(), key=lambda r: (r.id is not None, r.id or 0)):
        groups[r.host].append(r.leaf)
    subroots = {g: root_by_brute_force(of, fanout) for g, of in groups.items()}
    root = root_by_brute_force([subroots[g] for g in (None, "a", "b", "é")], fanout)
    assert len(found) == len(rows)
    assert all((r.subroot, r.root, r.folded) == (subroots[r.host], root, root) and r.other != root for r in found)
    assert sha("1:1", "-") == leaves.select(manifest.row_digest(F.lit(1), F.lit(None))).first()[0]


def test_empty_tables_give_empty_results(docs):
    none = docs.where(F.lit(False))
    files = tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")
    leaves = none.select("doc_id", "text", F.col("text").alias("leaf"))
    assert token_counts.count_tokens(none, files[0]).count() == 0
    assert token_alignment.align_tokens(none, *files).count() == 0
    assert manifest.with_proofs(leaves, "leaf", "text", "doc_id").count() == 0
