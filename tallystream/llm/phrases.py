"""Phrases whose words occur together much more often than by chance.

Counting goes by length.  A phrase can be frequent only if the two phrases one word shorter in
it are, so a scan proposes the phrases whose parts passed, summed up before the shuffle.  The
proposals become double-array tries of bounded size.  One more scan finds what follows from every
word on, as far as it may be a phrase, and Spark brings it, summed up, to the trie that holds its
beginning.  The trie is walked along it and counts the states reached.  So the work grows with the
texts, not with texts times tries.  Phrases never cross a piece of text between two punctuation marks.

Between tasks a word is its 64-bit key, and a phrase the keys of its words in a row.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window, functions as F

from tallystream.llm.storage import small_batches, stored
from tallystream.llm.tries import double_array, trie_nodes
from tallystream.llm.words import BLOCK_BYTES, Words, blocks, mix, scan_words

#: Phrases in one trie.  A task builds a trie, so this bounds its memory.
TRIE_PHRASES = 250_000

#: A word takes two steps in a trie, by the quotient and the rest of its number: few symbols pack densely.
DIGIT = 1024

#: Bits of the filter that tells which shorter phrases passed.  Other phrases may slip through it, none is lost.
FILTER_BITS = 27

#: Different phrases that a task adds up before it passes them on.
HELD = 1 << 16

#: Bytes of text scanned at once for phrases.  Every task holds many times as much while it scans.
SCANNED = 1 << 18

_PIECE_END, _BETWEEN = np.zeros(256, bool), np.zeros(256, bool)
_PIECE_END[list(b".,;:!?\n\v\f\r")] = True
_BETWEEN[list(b".,;:!?\n\v\f\r \t")] = True


def _read(batches, size: int = SCANNED):
    """Per block: its words, whether each word and the next lie in one piece, languages, and each word's one of them."""
    for block in blocks(batches, size=size):
        words = scan_words(block.column("text"), lower=True, between=_BETWEEN)
        if not len(words.key):
            continue
        cuts = np.zeros(len(words.data) + 1, np.int32)
        np.cumsum(_PIECE_END[words.data], out=cuts[1:])
        text = words.text
        joined = np.r_[(cuts[words.end[:-1]] == cuts[words.start[1:]]) & (text[1:] == text[:-1]), False]
        lang = block.column("lang").dictionary_encode()
        yield words, joined, lang.dictionary.to_pylist(), lang.indices.to_numpy()[text]


def _lang_keys(names: list[str]) -> np.ndarray:
    return np.array([int.from_bytes(hashlib.md5(x.encode()).digest()[:8], "little") for x in names], np.uint64)


def _phrase_key(lang: np.ndarray, words: list[np.ndarray]) -> np.ndarray:
    key = lang
    for word in words:
        key = mix(key * np.uint64(0x9E3779B97F4A7C15) + word)
    return key


def _packed(keys: np.ndarray) -> pa.Array:
    """Rows of 64-bit keys as binary values."""
    size = keys.shape[1] * 8
    offsets = np.arange(len(keys) + 1, dtype=np.int32) * size
    return pa.Array.from_buffers(pa.binary(), len(keys), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(keys))])


def _distinct(key: np.ndarray, columns: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Adds up the counts of equal rows.  Unequal rows with one key, if any, stay apart."""
    if not len(key):
        return key, columns, counts
    order = np.argsort(key)
    key, columns, counts = key[order], columns[order], counts[order]
    first = np.flatnonzero(np.r_[True, key[1:] != key[:-1]])
    other = (columns != np.repeat(columns[first], np.diff(np.r_[first, len(key)]), 0)).any(1)
    total = np.add.reduceat(np.where(other, 0, counts), first)
    return np.r_[key[first], key[other]], np.r_[columns[first], columns[other]], np.r_[total, counts[other]]


def _vocabulary(batches):
    """Every word with its text and count, once for each block and language."""
    for words, _, names, lang in _read(batches, BLOCK_BYTES):
        _, first, counts = np.unique(_phrase_key(_lang_keys(names)[lang], [words.key]), return_index=True, return_counts=True)
        body = words.data.tobytes()
        text = [body[a:b].lower() for a, b in zip(words.start[first].tolist(), words.end[first].tolist())]
        yield pa.RecordBatch.from_arrays(
            [pa.array(names, pa.string()).take(pa.array(lang[first])), _packed(words.key[first][:, None]), pa.array(text, pa.binary()).cast(pa.string()), pa.array(counts)],
            names=["lang", "phrase", "text", "n"],
        )


def _added_up(found):
    """Adds up equal phrases of ``found``: languages, each phrase's one of them, and the keys of its words."""
    names, held = [], {}

    def rows(tally):
        _, columns, counts = tally
        return pa.RecordBatch.from_arrays([pa.array(names, pa.string()).take(pa.array(columns[:, 0].astype(np.int64))), _packed(columns[:, 1:]), pa.array(counts)], names=["lang", "phrase", "n"])

    for block_names, lang, words in found:
        names += [x for x in block_names if x not in names]
        code = np.array([names.index(x) for x in block_names], np.uint64)[lang]
        key = _phrase_key(_lang_keys(block_names)[lang], words)
        own = held.setdefault(len(words), [])
        own.append(_distinct(key, np.stack([code, *words], 1), np.ones(len(key), np.int64)))
        if sum(len(x[0]) for x in own) > 2 * HELD:
            own[:] = [_distinct(*map(np.concatenate, zip(*own)))]
            if len(own[0][0]) > HELD:
                yield rows(own.pop())
    for own in held.values():
        if own:
            yield rows(_distinct(*map(np.concatenate, zip(*own))))


def _passed(bits: np.ndarray, key: np.ndarray) -> np.ndarray:
    """Whether the filter ``bits`` has each phrase key."""
    cell = key >> np.uint64(64 - FILTER_BITS)
    return (bits[cell >> np.uint64(3)] >> (cell & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def _proposals(length: int, passed):
    """Scans for phrases of ``length`` words whose two shorter parts are in the filter ``passed``."""

    def found(batches):
        for words, joined, names, lang in _read(batches):
            at = np.flatnonzero(joined)
            for d in range(1, length - 1):
                at = at[joined[at + d]]
            n = len(words.key) - length + 2
            known = _passed(passed.value, _phrase_key(_lang_keys(names)[lang[:n]], [words.key[d : n + d] for d in range(length - 1)]))
            at = at[known[at] & known[at + 1]]
            yield names, lang[at], [words.key[at + d] for d in range(length)]

    return lambda batches: _added_up(found(batches))


def _openings(shortest: int, longest: int, passed):
    """Scans for what follows from each word on, as far as it is in the filter ``passed`` of phrases and their beginnings."""

    def found(batches):
        for words, joined, names, lang in _read(batches):
            at = np.arange(len(words.key))
            for d in range(shortest - 1):
                at = at[joined[at + d]]
            key = _phrase_key(_lang_keys(names)[lang[at]], [words.key[at + d] for d in range(shortest)])
            known = _passed(passed.value, key)
            at, key = at[known], key[known]
            for length in range(shortest, longest + 1):
                further = joined[at + length - 1] & (length < longest)
                longer = _phrase_key(key[further], [words.key[at[further] + length]])
                further[further] = known = _passed(passed.value, longer)
                ends = at[~further]
                yield names, lang[ends], [words.key[ends + d] for d in range(length)]
                at, key = at[further], longer[known]

    return lambda batches: _added_up(found(batches))


def _filter(phrases: DataFrame):
    """A bit for each of ``phrases``, in a table of fixed size that every task gets."""

    def cells(batches):
        for batch in batches:
            size = pc.binary_length(batch.column("phrase"))
            for part in (batch.filter(pc.equal(size, x)) for x in size.unique()):
                lang = part.column("lang").dictionary_encode()
                keys = np.frombuffer(b"".join(part.column("phrase").to_pylist()), np.uint64).reshape(part.num_rows, -1)
                at = _phrase_key(_lang_keys(lang.dictionary.to_pylist())[lang.indices.to_numpy()], list(keys.T)) >> np.uint64(64 - FILTER_BITS)
                yield pa.RecordBatch.from_arrays([pa.array((at >> np.uint64(5)).astype(np.int64)), pa.array((np.uint64(1) << (at & np.uint64(31))).astype(np.int64))], names=["cell", "bits"])

    table = phrases.select("lang", "phrase").mapInArrow(cells, "cell long, bits long").groupBy("cell").agg(F.bit_or("bits").alias("bits")).toArrow()
    bits = np.zeros(1 << (FILTER_BITS - 5), np.uint32)
    bits[table["cell"].to_numpy()] = table["bits"].to_numpy().astype(np.uint32)
    return phrases.sparkSession.sparkContext.broadcast(bits.view(np.uint8))


def _unpacked(phrases: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The keys of the words of packed phrases, a row for each phrase, and which of them are there."""
    length = pc.binary_length(phrases).to_numpy() // 8
    real = np.arange(length.max(initial=0)) < length[:, None]
    keys = np.zeros(real.shape, np.int64)
    keys[real] = np.frombuffer(b"".join(phrases.to_pylist()), np.int64)
    return keys, real


def _walked(phrases: pa.Table, openings: pa.Table) -> pa.Table:
    """Builds a trie of ``phrases``, walks it along all ``openings`` at once and adds up their n in the states they reach."""
    if not len(phrases) or not len(openings):
        return pa.table({"lang": pa.array([], pa.string()), "phrase": pa.array([], pa.binary()), "f": pa.array([], pa.int64())})
    keys, real = _unpacked(phrases["phrase"])
    alphabet = np.unique(keys[real])
    lang = phrases["lang"].combine_chunks().dictionary_encode()
    roots = len(lang.dictionary)
    digits = np.stack(np.divmod(np.searchsorted(alphabet, keys), DIGIT), 2).reshape(len(keys), -1) + 1
    node, parent, symbol = trie_nodes(lang.indices.to_numpy(), np.where(np.repeat(real, 2, 1), digits, 0), 2 * real.sum(1), roots)
    slot, slot_base = double_array(parent, symbol, roots)
    size = max(slot.max(), slot_base.max() + symbol.max()) + 1
    base, check, counts = np.zeros(size, np.int64), np.full(size, -1), np.zeros(size, np.int64)
    base[slot], check[slot[roots:]] = slot_base, slot[parent[roots:]]

    keys, real = _unpacked(openings["phrase"])
    state = pc.fill_null(pc.index_in(openings["lang"], lang.dictionary), -1).to_numpy()
    at = np.flatnonzero(state >= 0)
    state, n = state[at], openings["n"].to_numpy()
    for word, there in zip(keys.T, real.T):
        number = np.minimum(np.searchsorted(alphabet, word[at]), len(alphabet) - 1)
        right = there[at] & (alphabet[number] == word[at])
        at, state, number = at[right], state[right], number[right]
        for digit in (number // DIGIT, number % DIGIT):
            # A state without a child for the symbol may point behind the last slot.
            state, above = np.minimum(base[state] + digit + 1, size - 1), state
            state = np.where(check[state] == above, state, -1)
            state[above < 0] = -1
        at, state = at[state >= 0], state[state >= 0]
        np.add.at(counts, state, n[at])
    _, first = np.unique(node, return_index=True)
    f = counts[slot[node[first]]]
    return phrases.select(["lang", "phrase"]).take(first[f > 0]).append_column("f", pa.array(f[f > 0]))


def phrase_counts(texts: DataFrame, phrases: DataFrame) -> DataFrame:
    """How often each of ``phrases`` (lang, phrase) occurs in ``texts`` (lang, text), as column f.

    The texts are scanned once, however many tries there are.
    """
    size = (F.length("phrase") / 8).cast("int")
    count, shortest, longest = phrases.agg(F.count("*"), F.min(size), F.max(size)).first()
    if not count:
        return phrases.select("lang", "phrase", F.lit(0).cast("long").alias("f"))
    beginnings = phrases.select("lang", "phrase", F.explode(F.sequence(F.lit(shortest), size)).alias("words")).select("lang", _part(0, F.col("words")).alias("phrase"))
    openings = texts.mapInArrow(_openings(shortest, longest, _filter(beginnings)), "lang string, phrase binary, n long")
    openings = openings.groupBy("lang", "phrase").agg(F.sum("n").alias("n"))
    # What begins alike shares a trie, so an opening meets all phrases that it can hold.
    shard = F.pmod(F.xxhash64("lang", _part(0, shortest)), F.lit(-(-count // TRIE_PHRASES))).alias("shard")
    tries = phrases.select("lang", "phrase", shard).groupBy("shard")
    return stored(tries.cogroup(openings.select("lang", "phrase", "n", shard).groupBy("shard")).applyInArrow(_walked, "lang string, phrase binary, f long"))


def _part(first: int | F.Column, words: int | F.Column) -> F.Column:
    """``words`` words of a phrase, from word ``first`` (from 0)."""
    return F.substring("phrase", F.lit(first) * 8 + 1, F.lit(words) * 8)


def collocations(docs: DataFrame, min_count: int = 10, max_words: int = 3, top: int = 2000, absorbed_percent: int = 50) -> DataFrame:
    """The ``top`` collocations of 2 to ``max_words`` words in each language of ``docs`` (lang, text).

    A phrase is cut in two where that makes its score smallest: a million times a * a / (l * r),
    rounded down, for a occurrences of the phrase, l of its first and r of its second part.  Ties go
    to the shorter first part.  A phrase inside a longer frequent one with at least
    ``absorbed_percent`` of its occurrences is left out.  Case of A-Z does not count.

    Null texts are empty, a null language is ``und``; repeated rows count each time.  No text or no
    phrase with ``min_count`` occurrences gives no rows.  Other columns are ignored.  Returns lang,
    rank (by score, a, then phrase), phrase, a, l, r, n (all words of the language) and score.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    with small_batches(docs.sparkSession):
        words = stored(texts.mapInArrow(_vocabulary, "lang string, phrase binary, text string, n long").groupBy("lang", "phrase", "text").agg(F.sum("n").alias("n")))
        level = words.where(F.col("n") >= min_count).select("lang", "phrase")
        frequent = level.limit(0)
        for length in range(2, max_words + 1):
            seen = texts.mapInArrow(_proposals(length, _filter(level)), "lang string, phrase binary, n long")
            level = stored(seen.groupBy("lang", "phrase").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count).select("lang", "phrase"))
            frequent = frequent.union(level)
        counts = phrase_counts(texts, frequent)
    # Words are counted already.
    counts = counts.union(words.where(F.col("n") >= min_count).select("lang", "phrase", "n"))

    size = (F.length("phrase") / 8).cast("int")
    found = counts.where(size > 1).select("lang", "phrase", F.col("f").alias("a"), size.alias("size"))
    cuts = found.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
    cuts = cuts.select("lang", "phrase", "a", "k", _part(0, F.col("k")).alias("left"), _part(F.col("k"), F.col("size") - F.col("k")).alias("right"))
    cuts = cuts.join(counts.toDF("lang", "left", "l"), ["lang", "left"]).join(counts.toDF("lang", "right", "r"), ["lang", "right"])
    # Up to 10**13 occurrences, all products are exact.
    cuts = cuts.withColumn("score", F.expr("cast(1000000 as decimal(7)) * cast(a as decimal(13)) * cast(a as decimal(13)) div (cast(l as decimal(13)) * cast(r as decimal(13)))"))
    scored = cuts.groupBy("lang", "phrase").agg(F.first("a").alias("a"), F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    inner = found.where("size > 2").withColumn("words", F.explode(F.sequence(F.lit(2), F.col("size") - 1))).withColumn("at", F.explode(F.sequence(F.lit(0), F.col("size") - F.col("words"))))
    longer = inner.select("lang", _part(F.col("at"), F.col("words")).alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    free = scored.join(longer, ["lang", "phrase"], "left").where(F.col("longer").isNull() | (100 * F.col("longer") < absorbed_percent * F.col("a")))

    # Texts are fetched for the best only, with all that tie with the last of them.
    best = F.desc("cut.score"), F.desc("a")
    tops = stored(free.withColumn("place", F.rank().over(Window.partitionBy("lang").orderBy(*best))).where(F.col("place") <= top).drop("place", "longer"))
    parts = tops.select("lang", F.col("phrase").alias("whole"), F.explode(F.sequence(F.lit(0), (F.length("phrase") / 8).cast("int") - 1)).alias("at"), "phrase").select("lang", "whole", "at", _part(F.col("at"), 1).alias("phrase"))
    spelt = parts.join(words.select("lang", "phrase", "text"), ["lang", "phrase"]).groupBy("lang", F.col("whole").alias("phrase")).agg(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("at", "text"))), lambda x: x["text"]), " ").alias("text"))
    sizes = words.groupBy("lang").agg(F.sum("n").alias("n"))
    named = tops.join(spelt, ["lang", "phrase"]).join(F.broadcast(sizes), "lang").withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best, "text")).cast("long"))
    return named.where(F.col("rank") <= top).select("lang", "rank", F.col("text").alias("phrase"), "a", "cut.l", "cut.r", "n", "cut.score")


def corpus_collocations(spark, data_dir: str) -> DataFrame:
    """The 2,000 best collocations of each language in the documents."""
    return collocations(spark.read.parquet(f"{data_dir}/documents.parquet"))
