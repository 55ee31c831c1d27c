"""SentencePiece encoding as a relational lattice, and decoding.

Texts are cut into words wherever no piece of the model holds the two neighbouring
characters, since no piece can reach across such a place: before spaces, but often before
a full stop, too.  Every distinct word is encoded once: its substrings are exploded and
joined to the piece table, and the pieces found are grouped by word into a lattice.  A
fold over the lattice then chooses the word's pieces, as the model's kind asks:

* unigram models: Viterbi, the path with the highest total score;
* BPE models: merges in the order of their scores, since the best path of a BPE model
  is not what its own encoder returns.

The result of a word is one number, whose bits say where pieces begin and end.  Texts
are then put together in chunks of documents, each of which gets the words it uses.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from stowage.llm.arrays import ranges
from stowage.llm.training_rows import hand_over_few

SPACE = "▁"
LONGEST = 60
CHUNK = 5120
CHUNK_BYTES = 32 << 20
HELD_WORDS = 2_000_000
MODEL_FILE = "piece_bpe_32k.model"


@dataclass
class Pieces:
    """A model's pieces; their table is as bounded as its vocabulary, so it may be broadcast."""

    model: bytes
    scores: dict[str, float]
    ids: dict[str, int]
    unigram: bool

    @staticmethod
    def load(path: str) -> Pieces:
        """Read a model file from the driver's disk.

        Only models that leave texts as they are and mark a text's start with a space
        are supported, and none whose pieces hold a space after another character.
        """
        with open(path, "rb") as file:
            model = file.read()
        proto = ModelProto()
        proto.ParseFromString(model)
        rules = proto.normalizer_spec
        normal = {p.piece: (k, p.score) for k, p in enumerate(proto.pieces) if p.type == p.NORMAL}
        if rules.precompiled_charsmap or rules.remove_extra_whitespaces or not rules.add_dummy_prefix \
                or any(SPACE in piece.lstrip(SPACE) or "\n" in piece for piece in normal):
            raise ValueError(f"{path}: this model changes texts or has pieces that join words")
        return Pieces(model, {p: s for p, (_, s) in normal.items()}, {p: k for p, (k, _) in normal.items()},
                      proto.trainer_spec.model_type == proto.trainer_spec.UNIGRAM)

    def table(self, spark: SparkSession) -> DataFrame:
        rows = pd.DataFrame({"piece": [p.replace(SPACE, " ") for p in self.scores], "score": self.scores.values()})
        return spark.createDataFrame(rows)


class Splitter:
    """Cuts texts between neighbours that no piece holds together."""

    def __init__(self, pieces: Iterable[str]) -> None:
        pairs = sorted({pair for piece in pieces for pair in zip(piece.replace(SPACE, " "), piece.replace(SPACE, " ")[1:])})
        known = sorted({c for pair in pairs for c in pair})
        number = {c: k for k, c in enumerate(known, 1)}
        self.number = np.zeros(0x110000, np.uint16)
        self.number[[ord(c) for c in known]] = np.arange(1, len(known) + 1)
        self.joined = np.zeros((len(known) + 1, len(known) + 1), bool)
        for a, b in pairs:
            self.joined[number[a], number[b]] = True

    def words(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """The words of all texts, in order, and how many each text has.

        A text that isn't empty begins with the space that the model puts before it.
        """
        given = [f" {text}" if text else "" for text in texts.to_pylist()]
        begins = np.cumsum([0, *map(len, given)])
        whole = "".join(given)
        numbers = self.number[np.frombuffer(whole.encode("utf-32-le"), np.uint32)]
        first = np.ones(len(numbers) + 1, bool)
        first[1:-1] = ~self.joined[numbers[:-1], numbers[1:]]
        first[begins] = True
        cuts = np.flatnonzero(first[:-1])
        return slices(whole.encode(), cuts), np.diff(np.searchsorted(cuts, begins))


def slices(content: bytes, begins: np.ndarray) -> pa.Array:
    """UTF-8 text cut before the given characters, the first of which is its own first."""
    places = np.flatnonzero((np.frombuffer(content, np.uint8) & 0xC0) != 0x80)
    offsets = np.append(places[begins], len(content)).astype(np.int32)
    return pa.StringArray.from_buffers(len(begins), pa.py_buffer(offsets), pa.py_buffer(content))


def _bit(place: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("long"), place)


def merged(edges: Column, length: Column) -> Column:
    """Fold BPE merges: of all edges that now join two neighbours, the best, leftmost one goes first.

    Edges come in that order.  Those that a merge has cut off or used up are dropped, so
    later steps look at fewer, and none once nothing is left to merge.
    """
    state = F.struct((_bit(length + 1) - 1).alias("cuts"), edges.alias("edges"))

    def step(now: Column, _: Column) -> Column:
        cuts = now["cuts"]
        ready = F.get(F.filter(now["edges"], lambda e: F.bit_count(cuts.bitwiseAND(e["inner"])) == 1), F.lit(0))

        def merge(chosen: Column) -> Column:
            left = cuts.bitwiseXOR(cuts.bitwiseAND(chosen["inner"]))

            def rest(after: Column) -> Column:
                open_edges = F.filter(now["edges"], lambda e: (after.bitwiseAND(e["outer"]) == e["outer"])
                                      & (after.bitwiseAND(e["inner"]) != 0))
                return F.struct(after.alias("cuts"), open_edges.alias("edges"))

            return F.when(chosen.isNotNull(), F.transform(F.array(left), rest)[0]).otherwise(
                F.struct(cuts.alias("cuts"), F.slice(now["edges"], 1, 0).alias("edges")))

        return F.when(F.size(now["edges"]) > 0, F.transform(F.array(ready), merge)[0]).otherwise(now)

    return F.aggregate(F.sequence(F.lit(2), length), state, step, lambda end: end["cuts"])


def viterbi(edges: Column, length: Column) -> Column:
    """Fold the path of the highest total score; edges are ordered by their end."""
    state = F.transform(F.sequence(F.lit(0), length), lambda i: F.struct(
        F.when(i == 0, 0.0).otherwise(float("-inf")).alias("total"), F.lit(1).cast("long").alias("cuts")))

    def step(best: Column, edge: Column) -> Column:
        before = F.get(best, edge["start"])
        total = before["total"] + edge["score"]
        reached = F.struct(total.alias("total"), before["cuts"].bitwiseOR(_bit(edge["end"])).alias("cuts"))
        return F.transform(best, lambda b, i: F.when((i == edge["end"]) & (total > b["total"]), reached).otherwise(b))

    return F.aggregate(edges, state, step, lambda best: F.get(best, length)["cuts"])


def segment_words(words: DataFrame, pieces: Pieces) -> DataFrame:
    """Add ``cuts`` to rows of distinct ``word`` values of at most ``LONGEST`` characters.

    Bit k is set where a piece begins or ends before character k.  Words in which a BPE
    model finds nothing to merge are left out.
    """
    others = [c for c in words.columns if c != "word"]
    length = F.length("word")
    longest = max(map(len, pieces.scores), default=1)
    starts = words.select(*words.columns, F.explode(F.sequence(F.lit(0), length - 1)).alias("start"))
    shortest = 1 if pieces.unigram else 2
    room = F.least(F.lit(longest), length - F.col("start"))
    parts = (starts.where(room >= shortest)
             .select(*words.columns, "start", F.explode(F.sequence(F.lit(shortest), room)).alias("size"))
             .select(*words.columns, "start", (F.col("start") + F.col("size")).alias("end"),
                     F.substring("word", F.col("start") + 1, F.col("size")).alias("piece")))
    # One part of each word carries the other columns, which may be long.
    carrier = (F.col("start") == 0) & (F.col("end") == shortest)
    parts = parts.select("word", "start", "end", "piece", carrier.alias("carrier"),
                         *[F.when(carrier, F.col(c)).alias(c) for c in others])
    table = F.broadcast(pieces.table(words.sparkSession))
    if pieces.unigram:
        unknown = min(pieces.scores.values(), default=0.0) - 10
        found = (parts.join(table, "piece", "left").where("score IS NOT NULL OR end = start + 1")
                 .withColumn("score", F.coalesce("score", F.lit(unknown))))
        edge = F.struct("end", "start", "score")
        fold = viterbi
    else:
        found = parts.join(table, "piece", "left").where("score IS NOT NULL OR carrier")
        outer = _bit(F.col("start")).bitwiseOR(_bit(F.col("end")))
        edge = F.struct((-F.col("score")).alias("rank"), "start", outer.alias("outer"),
                        (_bit(F.col("end")) - _bit(F.col("start") + 1)).alias("inner"))
        fold = merged
    edges = F.collect_list(F.when(F.col("score").isNotNull(), edge))
    lattice = found.groupBy("word").agg(F.sort_array(edges).alias("edges"),
                                        *[F.first(c, ignorenulls=True).alias(c) for c in others]).where(F.size("edges") > 0)
    return lattice.select("word", *others, fold(F.col("edges"), length).alias("cuts"))


def piece_ids(words: pa.Array, cuts: np.ndarray, pieces: Pieces, first_byte: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids of the pieces of all words, one after another, and how many each word has.

    A character without a piece becomes its bytes.
    """
    vocabulary = pa.array([p.replace(SPACE, " ") for p in pieces.ids], pa.string())
    numbers = np.array([*pieces.ids.values(), 0], np.int32)
    found, counts = [np.zeros(0, np.int32)], [np.zeros(0, np.int64)]
    for start in range(0, len(words), 2_000):
        own = words.slice(start, 2_000)
        lengths = pc.utf8_length(own).to_numpy(zero_copy_only=False)
        word, place = np.nonzero(cuts[start:start + 2_000, None] >> np.arange(LONGEST + 1) & 1)
        begins = place < lengths[word]
        word, place = word[begins], place[begins]
        content = "".join(own.to_pylist()).encode()
        parts = slices(content, (np.cumsum(lengths) - lengths)[word] + place)
        known = pc.fill_null(pc.index_in(parts, value_set=vocabulary), len(vocabulary)).to_numpy(zero_copy_only=False)
        size = pc.binary_length(parts).to_numpy(zero_copy_only=False).astype(np.int64)
        spelled = known == len(vocabulary)
        room = np.where(spelled, size, 1)
        ids = np.repeat(numbers[known], room)
        ids[ranges((np.cumsum(room) - room)[spelled], size[spelled])] = first_byte + np.frombuffer(
            content, np.uint8)[ranges((np.cumsum(size) - size)[spelled], size[spelled])].astype(np.int32)
        found.append(ids)
        counts.append(np.bincount(word, room, len(own)).astype(np.int64))
    return np.concatenate(found), np.concatenate(counts)


def in_chunks(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and the ``chunk`` in which a text is put together.

    A chunk has ``CHUNK`` consecutive ids, or all rows without one.  If its texts have more
    than ``CHUNK_BYTES``, it is split by a hash of id and text.
    """
    texts = documents.select("doc_id", "text", F.coalesce(F.floor(F.col("doc_id") / CHUNK), F.lit(-1 << 62))
                             .cast("long").alias("chunk"))
    parts = F.ceil(F.sum(F.octet_length("text")) / CHUNK_BYTES).alias("parts")
    large = texts.groupBy("chunk").agg(parts).where("parts > 1")
    part = F.pmod(F.xxhash64("doc_id", "text"), F.col("parts"))
    chunk = F.when(F.col("parts").isNotNull(), F.xxhash64("chunk", part)).otherwise(F.col("chunk"))
    return texts.join(F.broadcast(large), "chunk", "left").select("doc_id", "text", chunk.alias("chunk"))


def encode(documents: DataFrame, pieces: Pieces, into: str = "pieces") -> DataFrame:
    """``doc_id`` and the piece ids of whole texts, as the model's own encoder gives them.

    Null and empty texts have no pieces.  Words of more than ``LONGEST`` characters, which
    are no words of any language, go to the model's own encoder: their lattices would
    grow without bound.  ``doc_id`` must be an integer; it deals documents to chunks.
    """
    hand_over_few(documents.sparkSession)
    texts = in_chunks(documents)
    splitter = Splitter(pieces.scores)
    first_byte = SentencePieceProcessor(model_proto=pieces.model).piece_to_id("<0x00>")

    def used_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list[pa.Array]] = {}
        for batch in _short(batches):
            for number in batch["chunk"].unique():
                found, _ = splitter.words(batch.filter(pc.equal(batch["chunk"], number))["text"])
                found = found.unique()
                length = pc.utf8_length(found)
                encoded_here = pc.and_(pc.greater(length, 1), pc.less_equal(length, LONGEST))
                held.setdefault(number.as_py(), []).append(found.filter(encoded_here))
            while sum(len(words) for own in held.values() for words in own) > HELD_WORDS:
                yield _word_rows(held)
        while held:
            yield _word_rows(held)
        pa.default_memory_pool().release_unused()

    used = (texts.select("chunk", "text").mapInArrow(used_words, "chunk long, word string")
            .groupBy("word").agg(F.collect_set("chunk").alias("chunks")))
    known = segment_words(used, pieces).select(F.explode("chunks").alias("chunk"), "word", "cuts")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Documents of one chunk travel together and compressed."""
        options = pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", compression_level=6))
        for batch in batches:
            table = pa.Table.from_batches([batch])
            for number in table["chunk"].unique():
                own = table.filter(pa.compute.equal(table["chunk"], number)).select(["doc_id", "text"])
                sink = pa.BufferOutputStream()
                with pa.ipc.new_stream(sink, own.schema, options=options) as out:
                    out.write_table(own)
                yield pa.record_batch({"chunk": pa.array([number.as_py()], pa.int64()),
                                       "packed": pa.array([sink.getvalue().to_pybytes()], pa.binary())})

    def assemble(packed: pa.Table, words: pa.Table) -> pa.Table:
        parts, distinct = [], [pa.array([], pa.string())]
        for content in packed["packed"]:
            for batch in _short(pa.ipc.open_stream(content.as_py())):
                found, count = splitter.words(batch["text"])
                found = found.dictionary_encode()
                parts.append((batch["doc_id"], found.indices.to_numpy(zero_copy_only=False), count))
                distinct.append(found.dictionary)
        starts = np.cumsum([len(own) for own in distinct])
        every = pa.concat_arrays(distinct).dictionary_encode()
        del distinct, packed
        flat, begin, size = encode_distinct(every.dictionary, words)
        number = every.indices.to_numpy(zero_copy_only=False)
        # Workers live on after a task, and should hold no more than they need.
        del every, words
        pa.default_memory_pool().release_unused()
        rows = []
        for start, (names, places, count) in zip(starts, parts, strict=False):
            own = number[start + places]
            ends = np.append(0, np.cumsum(size[own]))[np.append(0, np.cumsum(count))]
            ids = pa.array(flat[ranges(begin[own], size[own])], pa.int32())
            rows.append(pa.record_batch([names, pa.ListArray.from_arrays(pa.array(ends, pa.int32()), ids)], schema))
        return pa.Table.from_batches(rows, schema)

    def encode_distinct(distinct: pa.Array, words: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Piece ids of distinct words, and where each word's begin and how many it has."""
        own = SentencePieceProcessor(model_proto=pieces.model)
        length = pc.utf8_length(distinct).to_numpy(zero_copy_only=False).astype(np.int64)
        short, long = np.flatnonzero(length <= LONGEST), np.flatnonzero(length > LONGEST)
        regular = distinct.take(pa.array(short))
        row = pc.index_in(regular, value_set=words["word"].combine_chunks())
        apart = pa.array((2 << length[short]) - 1)
        cuts = pc.coalesce(words["cuts"].combine_chunks().take(row), apart).to_numpy(zero_copy_only=False)
        flat, count = piece_ids(regular, cuts, pieces, first_byte)
        # The encoder puts a space before a text; a line break keeps it apart.
        others = [own.encode(word[1:]) if word[0] == " " else own.encode(f"\n{word}")[2:]
                  for word in distinct.take(pa.array(long)).to_pylist()]
        size = np.append(count, np.array([len(ids) for ids in others], np.int64))
        order = np.argsort(np.append(short, long))
        return np.concatenate([flat, *[np.array(ids, np.int32) for ids in others]]), (np.cumsum(size) - size)[order], size[order]

    schema = pa.schema({"doc_id": pa.int64(), into: pa.list_(pa.int32())})
    packed = texts.mapInArrow(pack, "chunk long, packed binary")
    return (packed.groupBy("chunk").cogroup(known.groupBy("chunk"))
            .applyInArrow(assemble, f"doc_id long, `{into}` array<int>"))


def _short(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows a few at a time, as the arrays made for each character take several times its bytes."""
    for batch in batches:
        for start in range(0, len(batch), 32):
            yield batch.slice(start, 32)


def _word_rows(held: dict[int, list[pa.Array]]) -> pa.RecordBatch:
    """Take one chunk's words out of ``held``; in order, they compress better."""
    number, found = held.popitem()
    words = pa.concat_arrays(found).unique().sort()
    return pa.record_batch({"chunk": pa.array(np.full(len(words), number)), "word": words})


def decode(encoded: DataFrame, pieces: Pieces, column: str = "pieces", into: str = "text") -> DataFrame:
    """Add the text of piece ids; null ids give a null text.

    Spark's own functions look up each piece's bytes, in hexadecimal as single ones may be
    parts of a character.  So no more Python processes are needed beside those that encode.
    """
    own = SentencePieceProcessor(model_proto=pieces.model)
    spelled = [own.id_to_piece(k)[3:-1] if own.is_byte(k) else "" if own.is_control(k)
               else own.id_to_piece(k).replace(SPACE, " ").encode().hex() for k in range(own.vocab_size())]
    table = F.split(F.lit(",".join(spelled)), ",")
    content = F.array_join(F.transform(column, lambda k: table[k]), "")
    text = F.unhex(F.regexp_replace(content, "^20", "")).cast("string")
    return encoded.withColumn(into, F.make_valid_utf8(text))


def _load(path: str | None) -> Pieces:
    return Pieces.load(path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE))


def document_pieces(spark: SparkSession, tables_dir: str, model: str | None = None) -> DataFrame:
    """Encode every document and decode it again.

    Returns doc_id, pieces, n_pieces and text_crc32, the checksum of the decoded text.
    ``model`` is a SentencePiece model file, by default one in the folder TOKENIZER_DIR.
    """
    pieces = _load(model)
    encoded = encode(spark.read.parquet(f"{tables_dir}/documents.parquet"), pieces)
    return decode(encoded, pieces).select("doc_id", "pieces", F.size("pieces").alias("n_pieces"),
                                          F.crc32(F.col("text").cast("binary")).alias("text_crc32"))


def encode_corpus(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Corpus stage: documents as piece ids, with their number, ready for training."""
    encoded = encode(documents, _load(None))
    return encoded.withColumn("n_pieces", F.size("pieces"))
