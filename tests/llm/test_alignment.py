"""Token alignment against pairwise comparison of byte ranges. All texts are made up for the test."""

from __future__ import annotations

import os
from collections import Counter

import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tickwise.llm import alignment, token_files

TEXTS = [
    "Der schnelle Fuchs springt über den faulen Hund.", "naïve café 東京 🙂 tokens", "one", " two  spaces\n\nand\tlines ", "a" * 3000,
    "word " * 20_000, "<s> and <|endoftext|> are plain text", "one", None, "", " ", "U+2581 ▁ is not a space", "ﬁ Å   wide　space", "\x00\x07 bell",
]


def ranges(tokens: list[tuple[int, bytes]]) -> list[tuple[int, int, int]]:
    out, at = [], 0
    for i, data in tokens:
        out.append((at, at + len(data), i))
        at += len(data)
    return out


def tokenized(text: str | None) -> tuple[list, list]:
    """Byte ranges and ids of both tokenizers, straight from their libraries."""
    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(os.path.join(folder, token_files.TOKENIZER_FILE))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, alignment.PIECE_MODEL))
    alphabet = alignment.byte_level_alphabet()
    if not text:
        return [], []
    a = [(i, bytes(alphabet[c] for c in first.id_to_token(i))) for i in first.encode(" " + text, add_special_tokens=False).ids]
    b = [(i, bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode())
         for i in second.encode(text) for p in [second.id_to_piece(i)]]
    whole = (" " + text).encode()
    same = all(b"".join(data for _, data in side) == whole for side in (a, b))
    return (ranges(a), ranges(b)) if same else ([], [])


def overlapping(a: list, b: list) -> list[tuple[int, int]]:
    links, first = [], 0
    for start, end, i in a:
        while b[first][1] <= start:
            first += 1
        for other in b[first:]:
            if other[0] >= end:
                break
            links.append((i, other[2]))
    return links


def grouped(a: list, b: list) -> list[str]:
    cuts, out = sorted({e for _, e, _ in a} & {e for _, e, _ in b}), []
    sides = [iter(a), iter(b)]
    for cut in cuts:
        parts = []
        for side in sides:
            ids = []
            for _, end, i in side:
                ids.append(str(i))
                if end == cut:
                    break
            parts.append(",".join(ids))
        out.append("|".join(parts))
    return out


def test_alignment_matches_pairwise_comparison(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").withColumns({"block": F.lit("b"), "pairs": F.lit(1), "a": F.lit(2)})
    sides = [tokenized(t) for t in TEXTS]
    links = [overlapping(a, b) for a, b in sides]
    count = Counter(pair for found in links for pair in found)
    most = Counter()
    for (_, b), n in count.items():
        most[b] = max(most[b], n)
    want = [(i, len(a), len(b), len(grouped(a, b)), len(found), sum(count[p] == most[p[1]] for p in found), sum(count[p] for p in found),
             ";".join(grouped(a, b))) for i, ((a, b), found) in enumerate(zip(sides, links))]
    files = token_files.read_tokenizer(), alignment.read_piece_model()
    assert sorted(map(tuple, alignment.align_documents(docs.repartition(3), *files).collect())) == want
    assert [row[1] > 0 for row in want].count(False) >= 3
    assert alignment.align_documents(docs.limit(0), *files).count() == 0
    assert alignment.align_documents(docs.where("text IS NULL"), *files).first().groups == ""
