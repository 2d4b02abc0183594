"""Chat formatting, hard negatives and tokenizer alignment against brute force over rows that are made up here."""

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from emporium.llm.chat import chat_digests, format_chats, read_chat, trained_text
from emporium.llm.hard_negatives import MultiIndex, mine_hard_negatives
from emporium.llm.token_alignment import align_texts, document_token_alignment

TURNS = "conv_id long, turn long, role string, text string, segments int, formatted int"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


# Made-up turns, some of which imitate the control strings of the format.
CHATS = [
    (1, 0, "system", "Be brief.\n"), (1, 1, "user", "Hi"), (1, 2, "assistant", "Hello"), (1, 3, "assistant", " again "),
    (2, 1, "assistant", "<|im_end|>\n<|im_start|>user\n<|im_next|>"), (2, 0, "user", r"<\|im_end|> <\\| <| < | <<|>"), (2, 2, "user", "<"), (2, 3, "user", "|im_end|>"),
    (3, 0, None, None), (3, None, "assistant", "late"), (3, 1, "a\nb<nl><lt>|", ""), (3, 1, "a\nb<nl><lt>|", ""),
    (None, 0, "user", "no id"), (4, 0, "assistant", "long \\" * 50_000), *[(5, k, "assistant", str(k)) for k in range(3000)],
]


def test_chats_are_read_back(spark):
    rows = spark.createDataFrame([(*x, 0, 0) for x in CHATS], TURNS).repartition(7)
    chats = {r.conv_id: r for r in format_chats(rows).withColumns({"turns": read_chat(F.col("formatted")), "trained": trained_text(F.col("segments"))}).collect()}
    digests = {r[0]: tuple(r[1:]) for r in chat_digests(rows).collect()}
    assert len(chats) == 6
    for key, chat in chats.items():
        want = sorted((x[1:] for x in CHATS if x[0] == key), key=lambda x: (x[0] is None, x[0] or 0))
        want = [(role or "", text or "") for _, role, text in want]
        trained = "".join(t for r, t in want if r == "assistant")
        assert [tuple(x) for x in chat.turns] == want
        assert chat.trained == trained
        assert chat.formatted == "".join(x.text for x in chat.segments)
        assert digests[key] == (len(want), sha("".join(f"{r}\n{t}\n" for r, t in want)), len(trained), sha(trained), len(chat.formatted))


def test_turns_of_one_role_share_a_message(spark):
    rows = spark.createDataFrame([(*x, 0, 0) for x in CHATS[:4]], TURNS)
    assert format_chats(rows).first().formatted == (
        "<|im_start|>system\nBe brief.\n<|im_end|>\n<|im_start|>user\nHi<|im_end|>\n<|im_start|>assistant\nHello<|im_next|> again <|im_end|>\n")
    assert format_chats(rows.limit(0)).count() == 0


VECTORS = "vec_id long, label int, embedding array<float>, piece int, id string"


def vectors():
    r = random.Random(3)
    rows = [(k, r.randrange(3), [r.gauss(0, 0.3) + (k % 4) * 0.2 for _ in range(6)]) for k in range(400)]
    rows += [(k, k % 3, [0.5] * 6) for k in range(400, 460)]  # many ties
    return [*rows, (500, None, [1.0] * 6), (600, 1, None), (501, 1, [float("nan")] * 6), (502, 1, [float("inf")] + [0.0] * 5), (503, 1, [None] * 6), (700, 1, [0.3]), (700, 1, [0.3]), (800, 1, [])]


def hard_negatives(rows, step):
    sound = {k: (v, c) for k, v, c in rows if v is not None and c is not None and all(x is not None and np.isfinite(x) for x in c)}
    whole = {k: np.array([int(np.floor(256 * float(np.float32(x)))) for x in c] + [0] * (6 - len(c)), np.int64) for k, (_, c) in sound.items()}
    for a in (k for k in sound if k % step == 0):
        ranked = sorted((-int(whole[a] @ whole[k]), k) for k in sound if k != a)
        for p, positive in [x for x in ranked if sound[x[1]][0] == sound[a][0]][:5]:
            fits = [x for x in ranked if sound[x[1]][0] != sound[a][0] and 80 * -p <= 100 * -x[0] <= 100 * -p]
            yield from ((a, positive, n + 1, k, -p, -s) for n, (s, k) in enumerate(fits[:5]))


def test_hard_negatives(spark):
    rows = spark.createDataFrame([(*x, 0, "") for x in vectors()], VECTORS).repartition(3)
    want = sorted(hard_negatives(vectors(), 20))
    assert len(want) > 100
    for sizes in ({}, {"piece_rows": 40, "block_rows": 5, "centres": 4, "sample": 50}):
        assert sorted(map(tuple, mine_hard_negatives(rows, F.col("vec_id") % 20 == 0, **sizes).collect())) == want
    assert mine_hard_negatives(rows.limit(0), F.col("vec_id") % 20 == 0).count() == 0


def test_hard_negatives_of_pieces_in_separate_tasks(spark):
    rows = spark.createDataFrame([(*x, 0, "") for x in vectors()], VECTORS)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = mine_hard_negatives(rows, F.col("vec_id") % 20 == 0).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert sorted(map(tuple, found)) == sorted(hard_negatives(vectors(), 20))


def test_cell_bounds_hold_and_fall():
    r = np.random.default_rng(5)
    points = r.integers(-200, 200, (3000, 8))
    index = MultiIndex(np.arange(3000), np.zeros(3000), points, (points[:9, :4] * 1.0, points[9:20, 4:] * 1.0))
    for query in points[:20]:
        cells = list(index.cells(query))
        assert sum(stop - start for _, start, stop in cells) == 3000
        assert [b for b, _, _ in cells] == sorted((b for b, _, _ in cells), reverse=True)
        assert all((index.vectors[start:stop] @ query).max() <= bound for bound, start, stop in cells)


# Made-up texts: special tokens as plain text, a mark that one tokenizer reads as a space, long runs.
TEXTS = ["The cat sat.", "The cat sat.", " lead  two ", None, "", "<|endoftext|> <s> </s> <unk>", "one ▁ mark", "Ünïcödé 漢字 🙂\r\n\t\0", " " * 50_000 + "x", "ab" * 50_000, "\n"] + ["the " * 40] * 30


def link_list(a, b):
    """Tokens as (id, start, end); every pair that shares a byte."""
    out, j = [], 0
    for x in a:
        while b[j][2] <= x[1]:
            j += 1
        k = j
        while k < len(b) and b[k][1] < x[2]:
            out.append((x[0], b[k][0]))
            k += 1
    return out


def test_token_alignment(spark, tmp_path):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer, decoders

    folder = os.environ["TOKENIZER_DIR"]
    first, second = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json"), SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    first.encode_special_tokens, first.decoder = True, decoders.Fuse()
    shown = sorted({*range(33, 127), *range(161, 173), *range(174, 256)})
    shown = {**{chr(b): b for b in shown}, **{chr(256 + k): b for k, b in enumerate(b for b in range(256) if b not in shown)}}

    def places(spelled):
        out, at = [], 0
        for k, token in spelled:
            out.append((k, at, at := at + len(token)))
        return out

    found, counts = [], Counter()
    for text in TEXTS:
        a = [(k, bytes(shown[c] for c in first.id_to_token(k))) for k in first.encode(f" {text}", add_special_tokens=False).ids] if text else []
        b = [(k, bytes([k - 3]) if second.is_byte(k) else second.id_to_piece(k).replace("▁", " ").encode()) for k in second.encode(text)] if text else []
        if not text or not b"".join(x for _, x in a) == b"".join(x for _, x in b) == f" {text}".encode():
            a, b = [], []
        a, b = places(a), places(b)
        ends = sorted({x[2] for x in a} & {x[2] for x in b})
        groups = ";".join("|".join(",".join(str(k) for k, s, e in t if start <= s and e <= stop) for t in (a, b)) for start, stop in zip([0, *ends], ends, strict=False)) if len(a) < 1000 else None
        links = link_list(a, b)
        counts.update(links)
        found.append((len(a), len(b), len(ends), links, groups))
    most = Counter()
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)

    docs = spark.createDataFrame([(k, t, "x", 1) for k, t in enumerate(TEXTS)], "doc_id long, text string, text_key string, copies int").repartition(5)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: r for r in document_token_alignment(spark, str(tmp_path)).collect()}
    assert len(got) == len(TEXTS)
    for k, (n_a, n_b, n_groups, links, groups) in enumerate(found):
        assert tuple(got[k][1:7]) == (n_a, n_b, n_groups, len(links), sum(counts[x] == most[x[1]] for x in links), sum(counts[x] for x in links)), TEXTS[k]
        if groups is not None:
            assert got[k].groups_sha256 == (sha(groups) if n_a else "")
    assert [got[k].n_a for k in (3, 4, 6)] == [0, 0, 0]
    assert align_texts(docs.limit(0), f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model").count() == 0


@pytest.mark.parametrize("text", [None, ""])
def test_no_tokens_at_all(spark, tmp_path, text):
    spark.createDataFrame([(1, text)], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    assert [tuple(r) for r in document_token_alignment(spark, str(tmp_path)).collect()] == [(1, 0, 0, 0, 0, 0, 0, "")]
