"""Byte-level BPE implemented as SQL queries that DuckDB runs inside each Spark partition.

Token ids are stored as one binary value per document, in the little-endian unsigned 32-bit format that training
code reads with ``numpy.frombuffer(ids, "<u4")``. No shuffle is required.
"""

import heapq
import sys
from base64 import b64decode
from collections.abc import Callable, Iterator
from functools import cache, partial
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark.sql import DataFrame

from revspan.llm.batches import (
    get_string_buffers,
    lengths_to_offsets,
    pack_token_ids,
    rebatch_by_size,
)
from revspan.llm.frames import DOC_ID, select_texts
from revspan.llm.vocabularies import (
    ID_LIST_TYPE,
    SPLIT_PATTERN,
    Encoder,
    encode_by_parts,
    split_before_spaces,
)

ENCODE_BATCH_BYTES = 8 * 2**20
WORDS_PER_QUERY = 30_000
# Approximate number of words in a task's token id cache before the cache is cleared.
REMEMBERED_WORDS = 1_000_000
# The recursive CTE rewrites a word once per merge, which is quadratic. Longer words use an equivalent heap-based merge.
MAX_RECURSIVE_WORD_LENGTH = 255
# A code point that no Unicode version will assign.
_NONCHARACTER = "\uffff"

# Each row is one token of a word, with its byte range (start, stop) and the next token. Each iteration finds a word's
# pair with the lowest (rank, start), packed into one integer, drops its left row and extends its right row.
MERGE_SQL = """
WITH RECURSIVE tokens(word, start, stop, token, follower, settled) AS (
    SELECT word, start::INT, start::INT + 1, token, follower, false
    FROM (SELECT word, unnest(range(len(ids))) AS start, unnest(ids) AS token, unnest(ids[2:]) AS follower FROM words)
    UNION ALL
    SELECT t.word,
           if(t.start = best.stop, best.start, t.start),
           t.stop,
           if(t.start = best.stop, best.rank, t.token),
           if(t.stop = best.start, best.rank, t.follower),
           best.word IS NULL
    FROM (FROM tokens WHERE NOT settled) AS t
    LEFT JOIN (
        SELECT word, (pair >> 16)::INT AS rank, ((pair >> 8) & 255)::INT AS start, (pair & 255)::INT AS stop
        FROM (
            SELECT word, min(rank::BIGINT * 65536 + start * 256 + stop) AS pair
            FROM tokens JOIN merges USING (token, follower)
            WHERE NOT settled
            GROUP BY word
        )
    ) AS best ON t.word = best.word
    WHERE t.start IS DISTINCT FROM best.start
)
SELECT word, token FROM tokens WHERE settled ORDER BY word, start
"""

DECODE_SQL = """
SELECT row_no, if(count(digits) = count(*), unhex(string_agg(digits, '' ORDER BY place)), NULL)
FROM tokens LEFT JOIN vocabulary USING (token)
GROUP BY row_no
"""


def read_ranks(file: Path | str) -> dict[bytes, int]:
    """Read a rank file in which each line holds a base64-encoded token and its rank, which is also its token id."""
    lines = filter(None, map(bytes.split, Path(file).read_bytes().splitlines()))
    ranks = {b64decode(token): int(rank) for token, rank in lines}
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(
            f"{file} is no byte-level vocabulary: some single bytes have no rank"
        )
    return ranks


@cache
def _get_newer_unicode_chars() -> frozenset[str]:
    """Return the characters that are assigned in the regex module's Unicode version but not in tiktoken's."""
    assigned_chars = regex.sub(
        r"[\p{Cn}\p{Cs}\p{Co}]+", "", "".join(map(chr, range(sys.maxunicode + 1)))
    )
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    encoding = tiktoken.Encoding(
        "unassigned", pat_str=r"\p{Cn}", mergeable_ranks=byte_ranks, special_tokens={}
    )
    return frozenset(bytes(encoding.encode_ordinary(assigned_chars)).decode())


def _make_splitter(
    pattern: str, newer_chars: frozenset[str]
) -> Callable[[str], tuple[str, ...]]:
    """Build a pre-tokenizer that returns matches of ``pattern``, treating ``newer_chars`` as non-alphanumeric.

    It returns tuples of strings because, unlike lists, they add no garbage collection overhead.
    """
    word_regex = regex.compile(pattern)
    mask_table = str.maketrans(dict.fromkeys(newer_chars, _NONCHARACTER))

    def split(text: str) -> tuple[str, ...]:
        if text.isascii() or newer_chars.isdisjoint(text):
            return tuple(word_regex.findall(text, concurrent=False))
        return tuple(
            text[match.start() : match.end()]
            for match in word_regex.finditer(text.translate(mask_table))
        )

    return split


def _build_merge_table(ranks: dict[bytes, int]) -> pa.Table:
    """Build a table of all token pairs whose concatenation is also a token."""
    pairs = [
        {
            "token": ranks[token[:split_pos]],
            "follower": ranks[token[split_pos:]],
            "rank": rank,
        }
        for token, rank in ranks.items()
        for split_pos in range(1, len(token))
        if token[:split_pos] in ranks and token[split_pos:] in ranks
    ]
    return pa.Table.from_pylist(
        pairs, pa.schema(dict.fromkeys(["token", "follower", "rank"], pa.int32()))
    )


def _create_database(name: str, table: pa.Table) -> duckdb.DuckDBPyConnection:
    """Create an in-process database with one table, limited to the task's single core and with disk spill disabled."""
    database = duckdb.connect(config={"threads": 1, "temp_directory": ""})
    database.from_arrow(table).create(name)
    return database


def _merge_long_word(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    stops = {start: start + 1 for start in range(len(word))}
    starts = {stop: start for start, stop in stops.items()}
    merge_heap: list[tuple[int, int, int]] = []

    def push_candidate(start: int | None, stop: int | None) -> None:
        if start is not None and stop is not None and word[start:stop] in ranks:
            heapq.heappush(merge_heap, (ranks[word[start:stop]], start, stop))

    for start in range(len(word) - 1):
        push_candidate(start, start + 2)
    while merge_heap:
        _, start, stop = heapq.heappop(merge_heap)
        if stops.get(middle := stops.get(start)) == stop:
            del stops[middle], starts[middle]
            stops[start], starts[stop] = stop, start
            push_candidate(starts.get(start), stop)
            push_candidate(start, stops.get(stop))
    return [ranks[word[start:stop]] for start, stop in stops.items()]


def _merge_words(
    database: duckdb.DuckDBPyConnection, ranks: dict[bytes, int], words: pa.Array
) -> pa.LargeListArray:
    data, offsets = get_string_buffers(words)
    byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)], np.int32)
    ids = pa.LargeListArray.from_arrays(offsets, byte_ids[data])
    database.register(
        "words", pa.table({"word": np.arange(len(words), dtype=np.int32), "ids": ids})
    )
    merged = database.execute(MERGE_SQL).fetchnumpy()
    return pa.LargeListArray.from_arrays(
        lengths_to_offsets(np.bincount(merged["word"])),
        merged["token"].astype(np.uint32),
    )


def _encode_words(
    database: duckdb.DuckDBPyConnection, ranks: dict[bytes, int], words: pa.Array
) -> pa.LargeListArray:
    """Return each word's token ids. In-vocabulary words skip merging, and very long words use the heap-based merge."""
    words = words.cast(pa.binary())
    skip_sql = pc.or_(
        pc.is_in(words, pa.array(ranks)),
        pc.greater(pc.binary_length(words), MAX_RECURSIVE_WORD_LENGTH),
    )
    python_words = words.filter(skip_sql).to_pylist()
    sql_words = words.filter(pc.invert(skip_sql))
    sql_ids = [
        _merge_words(database, ranks, sql_words[start : start + WORDS_PER_QUERY])
        for start in range(0, len(sql_words), WORDS_PER_QUERY)
    ]
    python_ids = [
        [ranks[word]] if word in ranks else _merge_long_word(word, ranks)
        for word in python_words
    ]
    return pa.concat_arrays([*sql_ids, pa.array(python_ids, ID_LIST_TYPE)]).take(
        pc.sort_indices(pc.sort_indices(skip_sql))
    )


def _make_cached_encoder(encoder: Encoder) -> Encoder:
    """Wrap an encoder with a cache so that it only encodes cache misses. Input strings must be distinct."""
    cache_keys, cached_ids = pa.array([], pa.large_string()), pa.array([], ID_LIST_TYPE)

    def encode_with_cache(strings: pa.Array) -> pa.LargeListArray:
        nonlocal cache_keys, cached_ids
        if len(cache_keys) > REMEMBERED_WORDS:
            cache_keys, cached_ids = cache_keys[:0], cached_ids[:0]
        indices = pc.index_in(strings, cache_keys).fill_null(-1).to_numpy().copy()
        misses = strings.filter(indices < 0)
        indices[indices < 0] = len(cache_keys) + np.arange(len(misses))
        cache_keys, cached_ids = pa.concat_arrays(
            [cache_keys, misses]
        ), pa.concat_arrays([cached_ids, encoder(misses)])
        return cached_ids.take(indices)

    return encode_with_cache


def encode(
    documents: DataFrame, rank_file: Path | str, pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Tokenize each full text and return ``doc_id`` and ``ids``, matching tiktoken's output without special tokens.

    Each match of ``pattern`` is a word. As in all standard patterns, a match must not run from a non-space into a
    space. The leftmost lowest-rank pair is merged until no merges remain, once per distinct word in a task.
    Each input row produces one output row, including duplicates and rows with a null id. Null or empty text yields
    no ids, and texts and words may have any length. Empty input yields no rows. Extra columns are ignored regardless
    of their names.
    """
    ranks = read_ranks(rank_file)
    broadcast_tokenizer = documents.sparkSession.sparkContext.broadcast(
        (ranks, _build_merge_table(ranks), _get_newer_unicode_chars())
    )

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task_ranks, merges, newer_chars = broadcast_tokenizer.value
        split = _make_splitter(pattern, newer_chars)
        with _create_database("merges", merges) as database:
            encode_words = _make_cached_encoder(
                partial(_encode_words, database, task_ranks)
            )

            @_make_cached_encoder
            def encode_chunks(chunks: pa.Array) -> pa.LargeListArray:
                words = list(map(split, chunks.to_numpy(False)))
                return encode_by_parts(
                    pa.array(words, pa.large_list(pa.large_string())), encode_words
                )

            for batch in rebatch_by_size(batches, size=ENCODE_BATCH_BYTES):
                ids = encode_by_parts(split_before_spaces(batch["text"]), encode_chunks)
                packed = pack_token_ids(ids.values.to_numpy(), ids.offsets.to_numpy())
                yield pa.record_batch({"doc_id": batch["doc_id"], "ids": packed})

    return select_texts(documents).mapInArrow(
        encode_partition, "doc_id BIGINT, ids BINARY"
    )


def decode(encoded: DataFrame, rank_file: Path | str) -> DataFrame:
    """Decode each row's token ids and return ``doc_id``, ``ids`` and the ``decoded`` bytes.

    Null ``ids`` are treated as empty and decode to empty bytes. ``decoded`` is null if any id is out of vocabulary.
    Duplicate rows are preserved. Empty input yields no rows. Extra columns are ignored regardless of their names.
    """
    ranks = read_ranks(rank_file)
    vocabulary = pa.table(
        {
            "token": pa.array(ranks.values(), pa.uint32()),
            "digits": [token.hex() for token in ranks],
        }
    )
    broadcast_vocabulary = encoded.sparkSession.sparkContext.broadcast(vocabulary)

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with _create_database("vocabulary", broadcast_vocabulary.value) as database:
            for batch in rebatch_by_size(batches, "ids"):
                ids = [
                    np.frombuffer(packed, "<u4") for packed in batch["ids"].to_pylist()
                ]
                rows = np.repeat(
                    np.arange(len(ids), dtype=np.int32), list(map(len, ids))
                )
                positions = np.arange(len(rows), dtype=np.int32)
                database.register(
                    "tokens",
                    pa.table(
                        {
                            "row_no": rows,
                            "place": positions,
                            "token": np.concatenate(ids),
                        }
                    ),
                )
                texts = dict(database.execute(DECODE_SQL).fetchall())
                decoded = pa.array(
                    [texts.get(row, b"") for row in range(len(ids))], pa.binary()
                )
                yield batch.append_column("decoded", decoded)

    token_ids = encoded.selectExpr(DOC_ID, "nvl(ids, X'') AS ids")
    return token_ids.mapInArrow(
        decode_partition, "doc_id BIGINT, ids BINARY, decoded BINARY"
    )
