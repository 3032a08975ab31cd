"""The alignment of two tokenizers against their own libraries and a plain merge."""

import hashlib
import os
from collections import Counter

import pytest
import sentencepiece
import tokenizers

from starweave.llm import alignment, queries
from starweave.session import new_work_dir

# made-up texts with odd spaces, special tokens as plain text, bytes outside the vocabularies and a mark that stands for a space
TEXTS = ["The cat sat on the mat.", "", None, " ", "  two  spaces ", "\t\n x\r\n", "日本 𐍈\x00", "<|endoftext|> <s> <unk>", "it's  we'll", "▁not given back", "ﬁ é é",
         "The cat sat on the mat.", " ".join(f"word{i * i % 89}" for i in range(3000)), "x" * 5000]


def plain(texts):
    folder = os.environ["TOKENIZER_DIR"]
    a_coder = tokenizers.Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    a_coder.encode_special_tokens = True
    b_coder = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    a_bytes = {i: t for t, i in alignment.load_byte_level(os.path.join(folder, "byte_bpe_50k.json")).items()}
    b_bytes = alignment.piece_bytes(b_coder)
    rows, links = [], []
    for text in texts:
        a, b = (a_coder.encode(" " + text, add_special_tokens=False).ids, b_coder.encode(text)) if text else ([], [])
        if text and not b"".join(a_bytes[i] for i in a) == b"".join(b_bytes[i] for i in b) == (" " + text).encode():
            a, b = [], []
        groups, j, done, at = [], 0, 0, [[], []]
        ends = 0
        for i in a:
            ends += len(a_bytes[i])
            at[0].append(i)
            while done < ends:
                done += len(b_bytes[b[j]])
                at[1].append(b[j])
                j += 1
            if done == ends:
                groups.append(at)
                at = [[], []]
        links.append([(g[0][-1], g[1][-1]) for g in groups])
        written = ";".join("|".join(",".join(map(str, side)) for side in g) for g in groups)
        rows.append([len(a), len(b), len(groups), len(groups), hashlib.sha256(written.encode()).hexdigest() if a else ""])
    counts = Counter(p for one in links for p in one)
    most = Counter()
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    return [(*r[:4], sum(counts[p] == most[p[1]] for p in one), sum(counts[p] for p in one), r[4]) for r, one in zip(rows, links)]


@pytest.mark.parametrize("lane", [8, 1024])
def test_alignment_equals_a_plain_merge(spark, monkeypatch, lane):
    monkeypatch.setattr(alignment, "LANE_BYTES", lane)
    monkeypatch.setattr(alignment, "BYTES_AT_ONCE", 200)
    folder = new_work_dir(spark, "made-up")
    spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").repartition(3).write.parquet(f"{folder}/documents.parquet")
    found = {r[0]: tuple(r[1:]) for r in queries.token_alignment(spark, folder).collect()}
    assert [found[i] for i in range(len(TEXTS))] == plain(TEXTS)


def test_groups_of_tokens(spark):
    folder = os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as f:
        model = f.read()
    docs = spark.createDataFrame([(None, "unbelievable 日本"), (7, None)], "key long, body string")
    found = {r.doc_id: r for r in alignment.align(docs, alignment.load_byte_level(os.path.join(folder, "byte_bpe_50k.json")), model, doc_id="key", text="body").collect()}
    one = found[None]
    assert sum(one.a_counts) == len(one.a_ids) > 0 and sum(one.b_counts) == len(one.b_ids) > 0 and len(one.a_counts) == len(one.b_counts)
    assert found[7].a_ids == found[7].b_ids == found[7].a_counts == []


def test_no_documents(spark):
    folder = new_work_dir(spark, "made-up")
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{folder}/documents.parquet")
    assert queries.token_alignment(spark, folder).collect() == []
