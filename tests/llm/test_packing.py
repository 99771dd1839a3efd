"""Packing and alignment of tokens against the tokenizers themselves, on made-up texts."""

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from wordcell.llm.alignment import align_documents, rate_links
from wordcell.llm.packing import best_fit, document_pieces, least_sequences, pack_lengths, pack_pieces
from wordcell.llm.tables import staged

SCHEMA = "doc_id long, text string, length string, n_a string"
TEXTS = ["", None, " ", "plain words, and more: 12345's", "<|endoftext|> in a text<|endoftext|>", "a▁b", "über straße ß😀 x", "\t\n  \n",
         "<s> </s> <unk> <0x41>", "long " * 3000, "é ﬁ № ①", "x" * 9000, "plain words, and more: 12345's", "zero\x00byte"]


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(2)
    texts = TEXTS + [" ".join(rng.choice("stone river Wolke öffnen 42 (see) don't".split()) for _ in range(rng.randint(1, 900))) for _ in range(80)]
    rows = [(i, text, "x", "y") for i, text in enumerate(texts)] + [(None, "no key", None, None), (3, texts[3], None, None)]
    return rows, spark.createDataFrame(rows, SCHEMA).repartition(5)


@pytest.mark.parametrize("low,high,n", [(1, 1024, 800), (200, 700, 900), (250, 400, 20_000), (5, 30, 300), (512, 512, 7), (1, 1, 1)])
def test_packings_hold_every_document_once(low, high, n):
    rng = random.Random(low)
    counts = Counter(rng.randint(low, high) for _ in range(n))
    least = least_sequences(np.array(list(counts)), np.array(list(counts.values())), 1024)
    totals = []
    for packing in (best_fit(counts, 1024), pack_lengths(dict(counts), 1024)):
        used = Counter()
        for filling, times in packing:
            assert sum(filling) <= 1024 and times > 0
            used.update({size: times * k for size, k in Counter(filling).items()})
        assert used == counts
        totals.append(sum(times for _, times in packing))
    assert least <= totals[1] <= totals[0]


def test_small_packings_are_as_small_as_can_be():
    def fewest(sizes, rooms=()):
        if not sizes:
            return len(rooms)
        options = [fewest(sizes[1:], (*rooms[:i], room - sizes[0], *rooms[i + 1 :])) for i, room in enumerate(rooms) if room >= sizes[0]]
        return min([*options, fewest(sizes[1:], (*rooms, 20 - sizes[0]))])

    rng = random.Random(9)
    for _ in range(60):
        sizes = sorted((rng.randint(2, 13) for _ in range(7)), reverse=True)
        assert sum(times for _, times in pack_lengths(dict(Counter(sizes)), 20)) == fewest(sizes), sizes


def test_packed_documents_hold_the_ids_of_the_tokenizer(spark, docs):
    from tokenizers import Tokenizer

    rows, table = docs
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    packed = pack_pieces(document_pieces(table, path, 2, 1024), 1024, ["doc_id", "piece"]).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for row in packed:
        pieces[row["doc_id"], row["piece"]].append(row)
        sequences[row["sequence_id"]].append((row["offset"], row["length"]))
    for key, text, *_ in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        first = (len(ids) - 1) % 1024 + 1
        stops = [first + 1024 * k for k in range((len(ids) + 1023) // 1024)]
        for piece, stop in enumerate(stops):
            own = pieces[key, piece].pop()
            assert (own["start"], own["start"] + own["length"]) == (max(0, stop - 1024), stop)
            assert zlib.crc32(own["ids"]) == zlib.crc32(np.array(ids[own["start"] : stop], "<u4").tobytes())
    assert not any(pieces.values())
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 1024


def test_alignment_matches_overlapping_bytes(spark, docs):
    import sentencepiece
    from tokenizers import Tokenizer

    rows, table = docs
    files = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    first = Tokenizer.from_file(files[0])
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=files[1])

    def spans(sizes):
        ends = np.cumsum(sizes).tolist()
        return list(zip([0, *ends], ends))

    expected, corpus = [], Counter()
    for key, text, *_ in rows:
        whole = f" {text}"
        a = first.encode(whole, add_special_tokens=False) if text else None
        b = second.encode(text) if text else []
        surface = b"".join(bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode()
                           for i in b)
        if not text or surface != whole.encode():
            expected.append((key, 0, 0, "", Counter()))
            continue
        sizes_b = [1 if second.is_byte(i) else len(second.id_to_piece(i).replace("▁", " ").encode()) for i in b]
        # The letters of a byte-level token stand for one byte each.
        sizes_a = [len(first.id_to_token(i)) for i in a.ids]
        spans_a, spans_b = spans(sizes_a), spans(sizes_b)
        assert spans_a[-1][1] == spans_b[-1][1]
        links, at = Counter(), 0
        for i, (start, stop) in enumerate(spans_a):
            while spans_b[at][1] <= start:
                at += 1
            j = at
            while j < len(b) and spans_b[j][0] < stop:
                links[a.ids[i], b[j]] += 1
                j += 1
        groups, here = [], ([], [])
        ends = {stop for _, stop in spans_a} & {stop for _, stop in spans_b}
        at = 0
        for i, (_, stop) in zip(a.ids, spans_a):
            here[0].append(i)
            if stop in ends:
                while at < len(b) and spans_b[at][1] <= stop:
                    here[1].append(b[at])
                    at += 1
                groups.append("|".join(",".join(map(str, side)) for side in here))
                here = ([], [])
        expected.append((key, len(a.ids), len(b), ";".join(groups), links))
        corpus += links
    from pyspark.sql import functions as F

    aligned = staged(align_documents(table, *files).withColumn("row", F.monotonically_increasing_id()), "aligned")
    got = aligned.collect()
    assert (sorted(((r["doc_id"], r["n_a"], r["n_b"], r["groups"], sorted(map(tuple, r["links"]))) for r in got), key=repr)
            == sorted(((*e[:4], sorted((*pair, n) for pair, n in e[4].items())) for e in expected), key=repr))
    assert all(r["n_groups"] == (r["groups"].count(";") + 1 if r["groups"] else 0) for r in got)
    most = defaultdict(int)
    for (_, b), n in corpus.items():
        most[b] = max(most[b], n)
    rated = {r["row"]: (r["n_links"], r["n_best"], r["count_sum"]) for r in rate_links(aligned, "row").collect()}
    for row in got:
        links = {(x["a"], x["b"]): x["n"] for x in row["links"]}
        assert rated.get(row["row"], (0, 0, 0)) == (
            sum(links.values()), sum(n for pair, n in links.items() if corpus[pair] == most[pair[1]]),
            sum(n * corpus[pair] for pair, n in links.items()))


def test_empty_tables(spark):
    docs = spark.createDataFrame([], SCHEMA)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    assert pack_pieces(document_pieces(docs, path, 2, 8), 8, ["doc_id"]).count() == 0
    aligned = align_documents(docs, path, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")).withColumnRenamed("doc_id", "row")
    assert aligned.count() == 0 and rate_links(aligned, "row").count() == 0
