"""Score texts with a probabilistic suffix tree learned from a corpus.

The tree predicts a token, a word or the end of a text, from the tokens before
it. A context of up to `DEPTH` words is a state if training texts hold it
`LEAST_COUNT` times or more and the distribution of its next tokens diverges
enough from that of the context one word shorter. Scoring uses the longest
context that is a state. The tree thus grows with the corpus.

In a state a token has its share of the state's count, less `DISCOUNT` for each
distinct token. What the discounts set free is shared out as in the longest
shorter state. Without a context it is the probability of an unseen word; all
unseen words count as one.

No task holds the tree. Documents are packed in chunks, written once; tasks read
a chunk where it lies. The counts lie in parts dealt out by hash. In each step every chunk sends its distinct words,
contexts with a next token, or contexts to their parts, where those of all
chunks are added up, and gets the totals back. It keeps them in a file, so they are sent only once. Traffic thus grows with what is
distinct in a chunk, and a very common word or context is as cheap as any. A
longer context is only asked for where the shorter ones are common enough, and
where none of its parts is known to occur in one chunk alone, as that chunk can
then count it by itself. Words are compared whole. The parts number words and
common contexts, so a context with a next token is a pair of numbers: exact, and
shorter than a hash that tells all contexts apart.

A null or empty text has one token, its end. Rows that repeat a `doc_id` are
scored each. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicdesk.llm.storage import new_file, open_output, output_folder, read_range, remove_folder, shuffles_removed
from civicdesk.llm.words import chunks, hashed_words
from civicdesk.session import staged

DEPTH = 3
LEAST_COUNT = 16
LEAST_DIVERGENCE = 0.02
DISCOUNT = 0.75
CHUNK_TEXT = 6 << 20
PART_TEXT = 48 << 20

# A next token's divergence is rounded to this part of a bit and added up in whole numbers, so that order does not matter.
_BIT = 1 << 6
_SPELLED, _TEXTS, _WORDS, _STATES = -2, -1, 0, DEPTH + 1
_ASKED = "part int, chunk long, keys binary, amounts binary"
_ANSWERS = "chunk long, part int, totals binary, ranks binary, n_keys long, n_total long, n_ranks long, n_common long"
_KEPT = "chunk long, step int, file string, offset long, lengths array<long>, n_keys long, n_total long, n_ranks long, n_common long"


def _packed(numbers: np.ndarray) -> bytes:
    """Whole numbers of 64 bits, compressed byte by byte as most are small."""
    planes = np.ascontiguousarray(numbers.view(np.uint8).reshape(-1, 8).T)
    return np.int64(len(numbers)).tobytes() + pa.compress(planes.tobytes(), codec="zstd", asbytes=True)


def _unpacked(data: bytes) -> np.ndarray:
    count = int(np.frombuffer(data, np.int64, 1)[0])
    planes = np.frombuffer(pa.decompress(memoryview(data)[8:], 8 * count, codec="zstd"), np.uint8)
    return np.ascontiguousarray(planes.reshape(8, count).T).reshape(-1).view(np.int64)


def _part_of(hashes: np.ndarray, parts: int) -> np.ndarray:
    """The part that each hash belongs to; parts ascend with the hashes."""
    return ((hashes >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)


def _spread(numbers: np.ndarray, bits: int) -> np.ndarray:
    """Numbers below 2**`bits` in another order that deals them evenly, in the highest bits; no two become one."""
    numbers, unused = numbers.astype(np.uint64), np.uint64(64 - bits)
    numbers = numbers * np.uint64(0x9E3779B97F4A7C15) << unused >> unused
    numbers ^= numbers >> np.uint64((bits + 1) // 2)
    return numbers * np.uint64(0xD1342543DE82EF95) << unused


def _joined(words: pa.Array) -> bytes:
    """Words, which hold no white space, as compressed lines."""
    text = pc.binary_join(pa.ListArray.from_arrays([0, len(words)], words), "\n")[0].as_buffer()
    return np.int64(text.size).tobytes() + pa.compress(text, codec="zstd", asbytes=True)


def _split(data: bytes) -> pa.Array:
    size = int(np.frombuffer(data, np.int64, 1)[0])
    text = np.frombuffer(pa.decompress(memoryview(data)[8:], size, codec="zstd"), np.uint8)
    # Every end of a word is followed by one byte, so the offsets are those of the lines.
    lines = np.concatenate([[0], np.flatnonzero(text == 10) + 1, [size + 1]])
    letters, shift = text[text != 10], np.arange(len(lines))
    return pa.StringArray.from_buffers(len(lines) - 1, pa.py_buffer((lines - shift).astype(np.int32)), pa.py_buffer(letters))


def _dealt(words: pa.Array, parts: int) -> tuple[np.ndarray, np.ndarray]:
    """The part of each word, and the order of words by part and within it by text."""
    part, order = _part_of(hashed_words(words, "spaced")[0], parts), np.asarray(pc.sort_indices(words)).astype(np.int64)
    return part, order[np.argsort(part[order], kind="stable")]


def _places(often: np.ndarray) -> np.ndarray:
    """Each word's place once the most frequent come first; texts pack best as such places, and these need not be stored."""
    places = np.empty(len(often), dtype=np.int64)
    places[np.argsort(-often, kind="stable")] = np.arange(len(often))
    return places


def _pack(folder: str, spelled: str, parts: int):
    """Write chunks of documents to a file, and tell where each chunk is.

    A chunk holds its texts as places in its distinct words. These words and their counts in training texts lie
    in a file of their own in the folder `spelled`, as they are read only once.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, offsets = TaskContext.get().partitionId() << 32, [0, 0]
        files = [new_file(folder, ".chunks"), new_file(spelled, ".words")]
        with open_output(files[0]) as texts, open_output(files[1]) as words_only:
            for document_chunk in (each for batch in batches for each in chunks(batch, "text", CHUNK_TEXT)):
                split = pc.ascii_split_whitespace(document_chunk.column("text").cast(pa.large_string()).fill_null(""))
                # Lower-casing comes after the split, as Arrow mislays the offsets of a slice's lower-cased texts.
                words = pc.ascii_lower(split.flatten()).dictionary_encode()
                codes, starts = np.asarray(words.indices), np.asarray(split.offsets, dtype=np.int64)
                filled = np.asarray(pc.not_equal(words.dictionary, "")).astype(bool)
                inside = filled[codes] if len(codes) else np.zeros(0, dtype=bool)
                ends = np.append(0, np.cumsum(inside))[starts - starts[0]]
                codes = (np.cumsum(filled) - 1)[codes[inside]] if len(codes) else np.zeros(0, np.int64)
                distinct = words.dictionary.filter(pa.array(filled)).cast(pa.string())
                flags = np.asarray(document_chunk.column("train").cast(pa.int8()), np.uint8)
                counts = np.bincount(codes[np.repeat(flags, np.diff(ends)).astype(bool)], minlength=len(distinct))
                part, order = _dealt(distinct, parts)
                steps, often = _packed(np.diff(part[order], prepend=0)), np.bincount(codes, minlength=len(distinct))[order]
                place = np.empty(len(order), dtype=np.int64)
                place[order] = _places(often)
                written = [
                    [_packed(np.diff(ends)), np.packbits(flags).tobytes(), _packed(place[codes]), _packed(often), steps],
                    [_packed(counts[order]), steps, _joined(distinct.take(pa.array(order)))],
                ]
                for output, data in zip((texts, words_only), written):
                    output.write(b"".join(data))
                ids, lengths = document_chunk.column("doc_id"), [[*map(len, data)] for data in written]
                columns = [
                    pa.array([number] * 2, pa.int64()),
                    pa.array([_TEXTS, _SPELLED], pa.int32()),
                    pa.ListArray.from_arrays([0, len(ids), len(ids)], ids),
                    pa.array(files),
                    pa.array(offsets, pa.int64()),
                    pa.array(lengths, pa.list_(pa.int64())),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["chunk", "step", "ids", "file", "offset", "lengths"])
                number, offsets = number + 1, [start + sum(own) for start, own in zip(offsets, lengths)]

    return pack


def _read_parts(row: dict) -> list[bytes]:
    """The parts of a chunk, as they were written."""
    data, ends = read_range(row["file"], row["offset"], sum(row["lengths"])), np.cumsum([0, *row["lengths"]])
    return [data[a:b] for a, b in zip(ends[:-1], ends[1:])]


def _deal_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split each chunk's distinct words by part."""
    for row in (row for batch in batches for row in batch.to_pylist()):
        counts, steps, words = _read_parts(row)
        counts, part, words = _unpacked(counts), np.cumsum(_unpacked(steps)), _split(words)
        if not len(counts):
            continue
        for own in np.split(np.arange(len(part)), np.flatnonzero(np.diff(part)) + 1):
            columns = [
                pa.array([int(part[own[0]])], pa.int32()),
                pa.array([row["chunk"]], pa.int64()),
                pa.array([_joined(words.take(pa.array(own)))], pa.binary()),
                pa.array([_packed(counts[own])], pa.binary()),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["part", "chunk", "keys", "amounts"])


def _answers(table: pa.Table, sent: list[np.ndarray], ranks: list[np.ndarray], *sums: int) -> pa.Table:
    """A row for each chunk that asked one part, the first with the part's `sums`."""
    columns = {
        "chunk": table["chunk"],
        "part": table["part"],
        "totals": pa.array([*map(_packed, sent)], pa.binary()),
        "ranks": pa.array([*map(_packed, ranks)], pa.binary()),
    }
    rest = [0] * (len(sent) - 1)
    return pa.table(columns | {name: pa.array([n, *rest], pa.int64()) for name, n in zip(("n_keys", "n_total", "n_ranks", "n_common"), sums)})


def _add_counts(table: pa.Table, places: list[np.ndarray], n_keys: int, least: int) -> pa.Table:
    """Add up one part's counts by the places of their keys, which ascend for each chunk.

    Totals are sent with two flags in the lowest bits: whether a single chunk
    asked, and whether this chunk was the first to ask. Keys that more chunks
    asked for are ranked if counted `least` times or more, the common ones
    first; a chunk gets the steps between its ranks.
    """
    totals, askers, first = np.zeros(n_keys, dtype=np.int64), np.zeros(n_keys, dtype=np.uint32), np.ones(n_keys, dtype=bool)
    for place, amounts in zip(places, table["amounts"]):
        totals[place] += _unpacked(amounts.as_py())
        askers[place] += 1
    common = (askers > 1) & (totals >= LEAST_COUNT)
    rare = (askers > 1) & (totals >= least) & ~common
    n_common, n_rare = int(common.sum()), int(rare.sum())
    rank, sent, ranks = np.cumsum(common) - 1, [], []
    rank[rare] = n_common + np.arange(n_rare)
    for place in places:
        sent.append(4 * totals[place] + 2 * (askers[place] == 1) + first[place])
        ranks.append(np.diff(np.append(rank[place[common[place]]], rank[place[rare[place]]]), prepend=0))
        first[place] = False
    return _answers(table, sent, ranks, int((totals > 0).sum()), int(totals.sum()), n_common + n_rare, n_common)


def _add_words(table: pa.Table) -> pa.Table:
    """The corpus counts of one part's words."""
    sent = [_split(value.as_py()) for value in table["keys"]]
    words = pa.concat_arrays(sent).dictionary_encode()
    rank = np.empty(len(words.dictionary), dtype=np.int64)
    rank[np.asarray(pc.sort_indices(words.dictionary))] = np.arange(len(rank))
    return _add_counts(table, np.split(rank[np.asarray(words.indices)], np.cumsum([*map(len, sent)])[:-1]), len(rank), 1)


def _add_continuations(table: pa.Table) -> pa.Table:
    """The corpus counts of one part's contexts with a next token."""
    asked = [np.cumsum(_unpacked(steps.as_py()).view(np.uint64)) for steps in table["keys"]]
    keys = np.sort(np.concatenate(asked))
    keys = keys[np.append(True, keys[1:] != keys[:-1])]
    return _add_counts(table, [np.searchsorted(keys, own).astype(np.uint32) for own in asked], len(keys), LEAST_COUNT)


def _add_states(table: pa.Table) -> pa.Table:
    """The distinct next tokens of one part's contexts, or 0 for one that is no state."""
    asked = [np.cumsum(_unpacked(steps.as_py())) for steps in table["keys"]]
    totals = np.zeros((2, 1 + max(int(own[-1]) for own in asked)), dtype=np.int64)
    for own, amounts in zip(asked, table["amounts"]):
        above, following = _unpacked(amounts.as_py()).reshape(2, -1)
        totals[:, own] += np.stack([above >> 1 ^ -(above & 1), following])
    followers = _followers(totals)
    return _answers(table, [followers[own] for own in asked], [followers[:0]] * len(asked), 0, 0, 0, 0)


def _followers(totals: np.ndarray) -> np.ndarray:
    """Distinct next tokens of the contexts that are not below the bar for states, 0 for others."""
    return totals[1] * (totals[0] >= 0)


def _keep(folder: str, step: int):
    """Write down what all parts have answered a chunk in a step."""

    def keep(table: pa.Table) -> pa.Table:
        table = table.sort_by("part")
        totals = np.concatenate([_unpacked(value.as_py()) for value in table["totals"]])
        ranks = np.concatenate([np.cumsum(_unpacked(value.as_py())) for value in table["ranks"]])
        parts, file = [_packed(totals), _packed(np.diff(ranks, prepend=0))], new_file(folder, ".totals")
        with open_output(file) as output:
            output.write(b"".join(parts))
        columns = {
            "chunk": table["chunk"][:1],
            "step": pa.array([step], pa.int32()),
            "file": [file],
            "offset": pa.array([0], pa.int64()),
            "lengths": pa.array([[*map(len, parts)]], pa.list_(pa.int64())),
            "n_keys": [pc.sum(table["n_keys"]).as_py()],
            "n_total": [pc.sum(table["n_total"]).as_py()],
            "n_ranks": [pc.max(table["n_ranks"]).as_py()],
            "n_common": [pc.max(table["n_common"]).as_py()],
        }
        return pa.table(columns)

    return keep


class _Chunk:
    """A chunk's tokens, each text's end included, with the totals that the corpus has sent so far.

    `counts[n]` says how often training texts hold each token after the `n`
    words before it, and `contexts[n]` how often they hold these `n` words;
    both are 0 where the words are no common context. `alone[n]` tells whether
    the token and the `n` words before it occur together in this chunk only.
    `marked[n]` holds for one place in the whole corpus of all where they do.
    `numbers[n]` is their number if they are common, below 0 if they occur in this chunk only.
    Numbers ascend by part, `spans[n]` for each. All words that other chunks
    hold too, and the end, have a number below `n_words` as next tokens.
    """

    def __init__(self, files: pa.Table, parts: int, n_words: int, spans: list[int], tokens: int, documents: int) -> None:
        self.files = {row["step"]: row for row in files.select(["step", "file", "offset", "lengths"]).to_pylist()}
        self.parts, self.n_words, self.spans = parts, n_words, spans
        sizes, flags, codes, often, steps = _read_parts(self.files[_TEXTS])
        sizes = _unpacked(sizes)
        flags = np.unpackbits(np.frombuffer(flags, np.uint8), count=len(sizes))
        codes = np.insert(_unpacked(codes).astype(np.int32), np.cumsum(sizes), -1)
        self.sizes = sizes + 1
        self.train = np.repeat(flags, self.sizes)
        self.is_end = codes < 0
        self.place = np.arange(len(codes), dtype=np.int32) - np.repeat((np.cumsum(self.sizes) - self.sizes).astype(np.int32), self.sizes)
        order, part = _places(_unpacked(often)), np.cumsum(_unpacked(steps))
        totals, ranks = self._kept(_WORDS)
        known = np.full(len(order) + 1, 4 * documents)
        known[order] = totals
        shared = np.flatnonzero((totals & 2 == 0) & (totals >> 2 > 0))
        shared = shared[np.argsort(2 * part[shared] + (totals[shared] >> 2 < LEAST_COUNT), kind="stable")]
        common = totals[shared] >> 2 >= LEAST_COUNT
        # The end comes last, which is also where code -1 points to.
        next_tokens, contexts = np.full(len(known), n_words - 1), -1 - np.arange(len(known))
        next_tokens[order[shared]] = part[shared] * ((n_words - 1) // parts) + ranks
        contexts[order[shared[common]]] = part[shared[common]] * spans[_WORDS] + ranks[common]
        self.codes, self.next_tokens, kind = codes, next_tokens, np.min_scalar_type(tokens)
        self.counts, self.contexts = [(known >> 2).astype(kind)[codes]], [np.full(len(codes), tokens, kind)]
        self.alone, self.marked, self.numbers = [(known & 2 > 0)[codes]], [np.zeros(0, dtype=bool)], [contexts[codes]]

    def _kept(self, step: int) -> tuple[np.ndarray, np.ndarray]:
        """The totals of a step in the order of their keys, and the ranks of the common ones."""
        if step not in self.files:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        totals, ranks = map(_unpacked, _read_parts(self.files[step]))
        return totals, np.cumsum(ranks)

    def key_bits(self, depth: int) -> int:
        """The bits that a number of `depth` words and one of a token take together."""
        return max(2, (self.parts * self.spans[depth - 1] * self.n_words).bit_length())

    def continuations(self, depth: int) -> tuple[np.ndarray, np.ndarray]:
        """Places whose token after `depth` words needs a count from the corpus, and the keys of these words and the token."""
        context = np.roll(self.counts[-1], 1)
        context[(self.place < depth) | (context < LEAST_COUNT)] = 0
        # What never follows fewer words never follows more.
        places = np.flatnonzero((context > 0) & (self.counts[-1] > 0))
        before, codes = self.numbers[-1][places - 1], self.codes[places]
        alone = self.alone[-1][places] | self.alone[-1][places - 1]
        own = places[alone]
        keys, first, inverse = np.unique(before[alone] * len(self.next_tokens) + codes[alone] + 1, return_index=True, return_inverse=True)
        self.contexts.append(context)
        self.counts.append(np.zeros_like(context))
        self.numbers.append(np.zeros(len(context) if depth < DEPTH else 0, dtype=np.int64))
        self.alone.append(np.zeros(len(context), dtype=bool))
        self.marked.append(np.zeros(len(context), dtype=bool))
        self.counts[-1][own] = np.bincount(inverse, self.train[own], len(keys))[inverse]
        self.alone[-1][own] = self.marked[-1][own[first]] = True
        if depth < DEPTH:
            self.numbers[-1][own] = -1 - inverse
        return places[~alone], _spread(before[~alone] * self.n_words + self.next_tokens[codes[~alone]], self.key_bits(depth))

    def learn(self, depths: int) -> None:
        """Take in the counts of tokens after up to `depths` words."""
        for depth in range(1, depths + 1):
            places, keys = self.continuations(depth)
            keys, first, inverse = np.unique(keys, return_index=True, return_inverse=True)
            totals, ranks = self._kept(depth)
            self.marked[depth][places[first]] = totals & 1 > 0
            self.counts[depth][places], self.alone[depth][places] = (totals >> 2)[inverse], (totals & 2 > 0)[inverse]
            if depth < DEPTH:
                common = (totals & 2 == 0) & (totals >> 2 >= LEAST_COUNT)
                numbers = self.numbers[depth].min(initial=0) - 1 - np.arange(len(keys))
                numbers[common] = _part_of(keys[common], self.parts) * self.spans[depth] + ranks
                self.numbers[depth][places] = numbers[inverse]

    def common_contexts(self, depth: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The places after a common context of `depth` words, which one each has, and these contexts' numbers and totals in this chunk.

        The totals are how far a context is above the bar for states, and its distinct next tokens.
        """
        places = np.flatnonzero(self.contexts[depth])
        numbers, inverse = np.unique(self.numbers[depth - 1][places - 1], return_inverse=True)
        marked = self.marked[depth][places] & (self.counts[depth][places] > 0)
        own, context = places[marked], inverse[marked]
        count, shorter = self.counts[depth][own], self.counts[depth - 1][own]
        bits = np.log2(count / self.contexts[depth][own]) - np.log2(shorter / self.contexts[depth - 1][own])
        # Counts that differ by chance alone diverge by about 0.7 bits per distinct token and occurrence.
        above = np.rint(_BIT * (count * (bits - LEAST_DIVERGENCE) - 2))
        totals = np.stack([np.bincount(context, above, len(numbers)), np.bincount(context, minlength=len(numbers))])
        return places, inverse, numbers, totals.astype(np.int64)

    def scores(self, distinct: int) -> np.ndarray:
        """Log10 probability of each token after the longest context that is a state."""
        tokens, documents = int(self.contexts[0][0]), int(self.counts[0][self.is_end][0])
        seen = self.counts[0] - np.where(self.is_end, 0, DISCOUNT)
        chance = np.where(self.counts[0] > 0, seen, DISCOUNT * distinct or 1) / (tokens + (not distinct) + (not documents))
        answered = self._kept(_STATES)[0]
        for depth in range(1, DEPTH + 1):
            places, inverse, numbers, totals = self.common_contexts(depth)
            n_own = int(np.searchsorted(numbers, 0))
            followers = np.append(_followers(totals[:, :n_own]), answered[: len(numbers) - n_own])[inverse]
            answered = answered[len(numbers) - n_own :]
            own, followers = places[followers > 0], followers[followers > 0]
            total = self.contexts[depth][own]
            chance[own] = (np.maximum(0, self.counts[depth][own] - DISCOUNT) + DISCOUNT * followers * chance[own]) / total
        return np.log10(chance)


def _asked(chunk: pa.ChunkedArray, part: np.ndarray, keys: np.ndarray, amounts: np.ndarray) -> pa.Table:
    """A row for each part with its keys, which ascend within it, and their amounts."""
    found, starts = np.unique(part, return_index=True)
    spans = [*zip(starts, np.append(starts[1:], len(keys)))]
    columns = {
        "part": pa.array(found, pa.int32()),
        "chunk": pa.array([chunk[0].as_py()] * len(found), pa.int64()),
        "keys": pa.array([_packed(np.diff(keys[a:b], prepend=keys.dtype.type(0))) for a, b in spans], pa.binary()),
        "amounts": pa.array([_packed(amounts[:, a:b].reshape(-1)) for a, b in spans], pa.binary()),
    }
    return pa.table(columns)


def _ask_continuations(depth: int, *corpus):
    """Each chunk's distinct contexts of `depth` words with a next token and their counts in it, split by part."""

    def ask(files: pa.Table) -> pa.Table:
        chunk = _Chunk(files, *corpus)
        chunk.learn(depth - 1)
        places, keys = chunk.continuations(depth)
        keys, inverse = np.unique(keys, return_inverse=True)
        counts = np.bincount(inverse, chunk.train[places], len(keys)).astype(np.int64)
        return _asked(files["chunk"], _part_of(keys, chunk.parts), keys >> np.uint64(64 - chunk.key_bits(depth)), counts[None])

    return ask


def _ask_states(*corpus):
    """Each chunk's common contexts that others may hold too, with their totals in it, split by length and part."""

    def ask(files: pa.Table) -> pa.Table:
        chunk, tables = _Chunk(files, *corpus), []
        chunk.learn(DEPTH)
        for depth in range(1, DEPTH + 1):
            _, _, numbers, totals = chunk.common_contexts(depth)
            totals, numbers = totals[:, numbers >= 0], numbers[numbers >= 0]
            # The sign goes to the lowest bit, as small numbers are packed best.
            totals[0] = totals[0] << 1 ^ totals[0] >> 63
            part, rank = np.divmod(numbers, max(1, chunk.spans[depth - 1]))
            tables.append(_asked(files["chunk"], part + (depth - 1) * chunk.parts, rank, totals))
        return pa.concat_tables(tables)

    return ask


def _sum_documents(distinct: int, *corpus):
    """Per document, the sums over its tokens. `distinct` words are those of training."""
    tokens, documents = corpus[-2:]
    every = np.log10(tokens + distinct + (documents > 0) + 1)

    def add(files: pa.Table) -> pa.Table:
        chunk = _Chunk(files, *corpus)
        chunk.learn(DEPTH)
        owner, sizes = np.repeat(np.arange(len(chunk.sizes)), chunk.sizes), chunk.sizes
        ids = files.filter(pc.equal(files["step"], _TEXTS))["ids"]
        return pa.table(
            {
                "doc_id": ids.combine_chunks().flatten(),
                "n_tokens": pa.array(sizes, pa.int64()),
                "n_known": pa.array(np.bincount(owner, chunk.counts[0] > 0, len(sizes)).astype(np.int64)),
                "base_score": np.bincount(owner, np.log10(chunk.counts[0] + 1.0), len(sizes)) - sizes * every,
                "score": np.bincount(owner, chunk.scores(distinct), len(sizes)),
            }
        )

    return add


def score_documents(documents: DataFrame, is_training: Column) -> DataFrame:
    """`doc_id`, `n_tokens`, `n_known`, `train_tokens`, `base_score` and `score` of every document.

    `base_score` is that of single-token frequencies with one added to each
    count, `score` that of the tree; both are log10 probabilities learned from
    the rows where `is_training` holds.
    """
    with shuffles_removed(documents.sparkSession):
        return _score_documents(documents, is_training)


def _score_documents(documents: DataFrame, is_training: Column) -> DataFrame:
    kind = documents.schema["doc_id"].dataType.simpleString()
    texts = documents.select("doc_id", "text", F.coalesce(is_training, F.lit(False)).alias("train"))
    size, learned = texts.agg(F.sum(F.octet_length("text")), F.count(F.when(F.col("train"), 1))).first()
    parts = 1 + (size or 0) // PART_TEXT
    schema = f"chunk long, step int, ids array<{kind}>, file string, offset long, lengths array<long>"
    folder, spelled = (output_folder(documents.sparkSession, label) for label in ("texts", "words"))
    packed = staged(texts.mapInArrow(_pack(folder, spelled, parts), schema), "chunks")
    # A fixed number, as the rows are few bytes that stand for much text.
    tasks = 1 + (size or 0) // (4 * CHUNK_TEXT)
    files = packed.where(F.col("step") == _TEXTS)

    def answered(asked: DataFrame, add, step: int) -> tuple[DataFrame, list[int]]:
        """Where each chunk keeps its answers, and the sums over all parts."""
        answers = asked.groupBy("part").applyInArrow(add, _ANSWERS)
        kept = staged(answers.groupBy("chunk").applyInArrow(_keep(folder, step), _KEPT), "totals")
        sums = kept.agg(F.sum("n_keys"), F.sum("n_total"), F.max("n_ranks"), F.max("n_common")).first()
        return files.unionByName(kept.drop("n_keys", "n_total", "n_ranks", "n_common"), allowMissingColumns=True), [n or 0 for n in sums]

    def by_chunk(*columns: str):
        return files.drop(*columns).repartition(tasks, "chunk").groupBy("chunk")

    dealt = packed.where(F.col("step") == _SPELLED).drop("ids").repartition(tasks, "chunk").mapInArrow(_deal_words, _ASKED)
    files, (distinct, words, n_ranks, n_common) = answered(dealt, _add_words, _WORDS)
    remove_folder(spelled)
    tokens, n_words, spans = words + learned, parts * n_ranks + 1, [n_common]
    for depth in range(1, DEPTH + 1):
        asked = by_chunk("ids").applyInArrow(_ask_continuations(depth, parts, n_words, spans, tokens, learned), _ASKED)
        files, (*_, n_common) = answered(asked, _add_continuations, depth)
        spans = [*spans, n_common]
    corpus = parts, n_words, spans, tokens, learned
    files, _ = answered(by_chunk("ids").applyInArrow(_ask_states(*corpus), _ASKED), _add_states, _STATES)
    result = f"doc_id {kind}, n_tokens long, n_known long, base_score double, score double"
    scored = staged(by_chunk().applyInArrow(_sum_documents(distinct, *corpus), result), "scores")
    return scored.withColumn("train_tokens", F.lit(tokens).cast("long"))
