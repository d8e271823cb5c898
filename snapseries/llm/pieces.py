"""SentencePiece encoding and decoding with a byte-pair model.

The corpus's most common words are exploded into their substrings of bounded
length, which join the model's piece table.  The pieces found are the edges of
each word's lattice.  A fold over them merges the best-scored neighbours until
none is left, which is how byte-pair models choose among all paths.

The ids of these words go to where the texts are read.  The few words beside
them are merged there, by the same rule, so no text is ever shuffled.
"""

from __future__ import annotations

import sys
from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Model:
    """A byte-pair model with byte fallback: scored pieces and the id of the first byte piece."""

    pieces: list[tuple[str, int, float]]
    first_byte: int

    @classmethod
    def load(cls, path: str) -> Model:
        """Read a ``.model`` file that the machine starting the job can open."""
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        plain = [i for i in range(len(model)) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]
        return cls([(model.id_to_piece(i), i, model.get_score(i)) for i in plain], model.piece_to_id("<0x00>"))

    def table(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(self.pieces, "piece string, id int, score double")


def merged(edges: Column, word: Column) -> Column:
    """The pieces of ``word`` after all merges; ``edges`` maps a piece to its score and id."""

    def step(parts: Column, _: Column) -> Column:
        pairs = F.transform(
            F.slice(parts, 2, F.size(parts)),
            lambda right, i: F.struct(
                F.try_element_at(edges, F.concat(F.get(parts, i), right))["score"].alias("score"), (-i).alias("left")
            ),
        )
        best = F.array_max(F.filter(pairs, lambda pair: pair["score"].isNotNull()))
        join = lambda at: F.concat(
            F.slice(parts, 1, at),
            F.array(F.concat(F.get(parts, at), F.get(parts, at + 1))),
            F.slice(parts, at + 3, F.size(parts)),
        )
        return F.transform(F.array(best), lambda b: F.when(b.isNull(), parts).otherwise(join(-b["left"])))[0]

    return F.aggregate(F.sequence(F.lit(1), F.length(word)), F.split(word, ""), step)


def encode_words(words: DataFrame, model: Model) -> DataFrame:
    """Add ids to the distinct, non-empty words in column ``word``."""
    longest = max(len(piece) for piece, _, _ in model.pieces)
    length = F.length("word")
    substrings = F.flatten(F.transform(
        F.sequence(F.lit(1), length),
        lambda at: F.transform(
            F.sequence(F.lit(1), F.least(F.lit(longest), length - at + 1)), lambda n: F.substring("word", at, n)
        ),
    ))
    # The piece table is as large as the model's vocabulary, whatever the corpus.
    table = F.broadcast(model.table(words.sparkSession))
    edge = F.when(F.col("id").isNotNull(), F.struct("piece", F.struct("score", "id")))
    lattice = (
        words.select("word", F.explode(F.array_distinct(substrings)).alias("piece"))
        .join(table, "piece", "left").filter("id is not null or length(piece) = 1")
        .groupBy("word").agg(F.map_from_entries(F.collect_list(edge)).alias("edges"))
    )
    as_bytes = lambda part: F.transform(
        F.filter(F.split(F.regexp_replace(F.hex(F.encode(part, "UTF-8")), "(..)", "$1 "), " "), lambda h: h != ""),
        lambda h: F.conv(h, 16, 10).cast("int") + model.first_byte,
    )
    ids = lambda part: F.coalesce(F.array(F.try_element_at("edges", part)["id"]), F.array())
    known = lambda part: F.try_element_at("edges", part).isNotNull()
    parts = F.transform(merged(F.col("edges"), F.col("word")), lambda p: F.when(known(p), ids(p)).otherwise(as_bytes(p)))
    return lattice.select("word", F.flatten(parts).alias("ids"))


def split_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """The words of all texts in one row, and how many of them lie before each text and before the end.

    A word is a line break, or spaces and what follows them up to the next space
    or line break.  No piece goes on past the end of a word, so words can be
    encoded alone.  Each text that is not empty starts with one more space.
    """
    spaced = pc.replace_substring(pc.fill_null(texts.cast(pa.large_string()), ""), "▁", " ")
    marked = pc.if_else(pc.equal(spaced, ""), spaced, pc.utf8_replace_slice(spaced, 0, 0, " "))
    borders = np.concatenate([[0], np.cumsum(pc.binary_length(marked).to_numpy())]).astype(int)
    joined = "".join(marked.to_numpy(zero_copy_only=False)).encode()
    text = np.frombuffer(joined, np.uint8)
    space, line = text == ord(" "), text == ord("\n")
    starts = line | np.roll(line, 1) | space & ~np.roll(space, 1)
    starts[borders[:-1][np.diff(borders) > 0]] = True
    begins = np.flatnonzero(starts)
    ends = pa.py_buffer(np.append(begins, len(text)))
    words = pa.LargeStringArray.from_buffers(len(begins), ends, pa.py_buffer(joined)).dictionary_encode()
    named = pa.DictionaryArray.from_arrays(words.indices, pc.replace_substring(words.dictionary, " ", "▁"))
    return named, np.searchsorted(begins, borders)


def common_words(docs: DataFrame, most: int, longest: int = 32) -> DataFrame:
    """The ``most`` most frequent words of all texts, as column ``word``.  Words over ``longest`` characters are left out."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                words, _ = split_words(batch.column(0).slice(at, 500))
                times = np.bincount(words.indices.to_numpy(), minlength=len(words.dictionary))
                found = pa.record_batch([words.dictionary.cast(pa.string()), pa.array(times, pa.int64())], ["word", "n"])
                yield found.filter(pc.less_equal(pc.utf8_length(found["word"]), longest))

    counts = docs.select("text").mapInArrow(counted, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return counts.orderBy(F.desc("n"), "word").limit(most).select("word")


def in_slices(rows: pa.Array, change: Callable[[pa.Array], pa.Array], size: int = 500) -> pa.Array:
    """``change(rows)``, a few rows at a time, so that Python objects are held for those alone."""
    return pa.concat_arrays([change(rows.slice(at, size)) for at in range(0, max(len(rows), 1), size)])


def numbered(model: Model) -> tuple[np.ndarray, int]:
    """The number of every character, and where the numbers of characters that are no piece begin.

    A piece's number is its id.
    """
    end = max([model.first_byte + 255, *(i for _, i, _ in model.pieces)]) + 1
    characters = np.arange(end, end + sys.maxunicode + 1)
    for piece, i, _ in model.pieces:
        if len(piece) == 1:
            characters[ord(piece)] = i
    return characters, end


def pair_table(model: Model) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All pairs of parts that make up a piece, in order, with the piece's rank and id."""
    characters, end = numbered(model)
    ids = {piece: i for piece, i, _ in model.pieces}
    number = lambda part: int(characters[ord(part)]) if len(part) == 1 else ids.get(part, -1)
    pairs = [
        (left * (end + len(characters)) + right, -score, i)
        for piece, i, score in model.pieces
        for at in range(1, len(piece))
        if (left := number(piece[:at])) >= 0 and (right := number(piece[at:])) >= 0
    ]
    # The last entry stands behind all pairs, so that every search ends inside the arrays.
    keys, ranks, joined = zip(*sorted(pairs), (np.iinfo(np.int64).max, np.inf, -1))
    return np.array(keys), np.array(ranks), np.array(joined)


def short_merger(model: Model, table: tuple[np.ndarray, np.ndarray, np.ndarray]) -> Callable[[list[str]], dict[str, list[int]]]:
    """A function from non-empty words of tens of characters to their ids; ``table`` is the model's :func:`pair_table`.

    Words with equally many parts are rows of one matrix.  Each of them merges
    its best pair, so that all have one part less, and is then joined by the
    words that have so many characters.
    """
    characters, end = numbered(model)
    size = end + len(characters)
    keys, ranks, joined = table

    def rank(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair = left * size + right
        at = np.searchsorted(keys, pair)
        return np.where(keys[at] == pair, ranks[at], np.inf)

    def without(rows: np.ndarray, at: np.ndarray) -> np.ndarray:
        return rows[np.arange(rows.shape[1]) != at[:, None]].reshape(len(rows), rows.shape[1] - 1)

    def spelled(parts: list[int]) -> list[int]:
        if max(parts) < end:
            return parts
        as_bytes = lambda part: [model.first_byte + byte for byte in chr(part - end).encode()]
        return [i for part in parts for i in ([part] if part < end else as_bytes(part))]

    def encode_words(words: list[str]) -> dict[str, list[int]]:
        by_length = defaultdict(list)
        for word in words:
            by_length[len(word)].append(word)
        longest, found = max(by_length, default=0), {}
        parts, scores, names = np.empty((0, longest), int), np.empty((0, max(longest - 1, 0))), np.empty(0, object)
        for n in range(longest, 0, -1):
            if new := by_length.get(n):
                rows = characters[np.frombuffer("".join(new).encode("utf-32-le"), "<u4").reshape(-1, n)]
                parts, names = np.concatenate([parts, rows]), np.concatenate([names, np.array(new, object)])
                scores = np.concatenate([scores, rank(rows[:, :-1], rows[:, 1:])])
            ready = scores.min(axis=1, initial=np.inf) == np.inf
            found.update(zip(names[ready], map(spelled, parts[ready].tolist())))
            if n == 1:
                break
            parts, scores, names = parts[~ready], scores[~ready], names[~ready]
            row, left = np.arange(len(parts)), scores.argmin(axis=1)
            both = joined[np.searchsorted(keys, parts[row, left] * size + parts[row, left + 1])]
            parts[row, left] = both
            parts, scores = without(parts, left + 1), without(scores, left)
            inner = left > 0
            scores[row[inner], left[inner] - 1] = rank(parts[row[inner], left[inner] - 1], both[inner])
            inner = left < n - 2
            scores[row[inner], left[inner]] = rank(both[inner], parts[row[inner], left[inner] + 1])
        return found

    return encode_words


def long_merger(model: Model) -> Callable[[str], list[int]]:
    """A function from one word of any length to its ids, in time near its length."""
    ranks = {piece: -score for piece, _, score in model.pieces}
    ids = {piece: i for piece, i, _ in model.pieces}

    def merged_long(parts: list[str | None]) -> list[str]:
        end = len(parts)
        after, before = list(range(1, end + 1)), list(range(-1, end - 1))

        def pair(left: int) -> tuple[float, int, str] | None:
            both = parts[left] + parts[after[left]] if left >= 0 and after[left] < end else None
            return (ranks[both], left, both) if both in ranks else None

        waiting = [found for found in map(pair, range(end)) if found]
        heapify(waiting)
        while waiting:
            _, left, both = heappop(waiting)
            right = after[left]
            # Either part may have been merged since the pair was noted.
            if parts[left] is None or right == end or parts[left] + parts[right] != both:
                continue
            parts[left], parts[right], after[left] = both, None, after[right]
            if after[left] < end:
                before[after[left]] = left
            for found in (pair(before[left]), pair(left)):
                if found:
                    heappush(waiting, found)
        return [part for part in parts if part is not None]

    def encode_word(word: str) -> list[int]:
        found: list[int] = []
        for part in merged_long(list(word)):
            found += [ids[part]] if part in ids else [model.first_byte + byte for byte in part.encode()]
        return found

    return encode_word


def encode(docs: DataFrame, model: Model, most: int = 20_000, short: int = 64, kept: int = 100_000) -> DataFrame:
    """Add ids, the piece ids of each whole text, to ``docs``; one row per input row.

    A null or empty text has no pieces, equal texts have equal ids.  A column
    ids of ``docs`` is replaced, all others stay.  ``most`` bounds the words
    whose ids are sent to all tasks.  Other words are merged together up to
    ``short`` characters, else one by one; a task remembers about ``kept`` of
    the short ones.  None of these changes a result.
    """
    words = {row["word"]: row["ids"] for row in encode_words(common_words(docs, most), model).collect()}
    shared = docs.sparkSession.sparkContext.broadcast((words, model, pair_table(model)))

    @F.arrow_udf("array<int>")
    def ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known, pieces, pairs = shared.value
        merge_short, merge_long = short_merger(pieces, pairs), long_merger(pieces)
        found = dict(known)

        def encoded(texts: pa.Array) -> pa.Array:
            nonlocal found
            words, borders = split_words(texts)
            distinct = words.dictionary.to_numpy(zero_copy_only=False).tolist()
            if len(found) > len(known) + kept:
                found = dict(known)
            others = [word for word in distinct if word not in found]
            long = {word: merge_long(word) for word in others if len(word) > short}
            found |= merge_short([word for word in others if len(word) <= short]) | long
            by_word = pa.array([found[word] for word in distinct], pa.list_(pa.int32())).take(words.indices)
            for word in long:
                del found[word]
            return pa.ListArray.from_arrays(by_word.offsets.take(pa.array(borders)), by_word.values)

        for texts in batches:
            yield in_slices(texts, encoded, 200)

    return docs.withColumn("ids", ids("text"))


def decode(model: Model, ids: str = "ids") -> Column:
    """The text behind a column of piece ids."""
    spelled = {i: piece.replace("▁", " ").encode() for piece, i, _ in model.pieces}
    spelled |= {model.first_byte + byte: bytes([byte]) for byte in range(256)}
    by_id = [spelled.get(i, b"") for i in range(max(spelled) + 1)]

    def joined_text(rows: pa.Array) -> pa.Array:
        parts = pa.array(by_id, pa.binary()).take(rows.flatten())
        lengths = pc.fill_null(pc.list_value_length(rows), 0).to_numpy()
        ends = pa.array(np.concatenate([[0], np.cumsum(lengths)]), pa.int64())
        joined = pc.binary_join(pa.LargeListArray.from_arrays(ends, parts), b"")
        return pa.array([row.decode(errors="replace")[1:] for row in joined.to_pylist()], pa.string())

    @F.arrow_udf("string")
    def text(rows: pa.Array) -> pa.Array:
        return in_slices(rows, joined_text)

    return text(ids)
