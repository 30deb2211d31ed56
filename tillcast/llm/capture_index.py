"""A two-level index that maps URLs to archive records.

Captures are sorted by a reversed-host key, so a site and its subdomains are adjacent, and are
stored as lines in compressed blocks. A sparse directory holds the first and last key of each
block. Lookups binary-search the directory and range-read only the blocks they need.

The index is range-partitioned by key. Each part is written by one task and has its own directory.
Only the table of parts is collected to the driver.
"""

import json
import math
from bisect import bisect_left, bisect_right
from collections import defaultdict
from functools import lru_cache
from itertools import chain, islice
from operator import itemgetter

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    concat,
    explode,
    from_json,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    reverse,
    sort_array,
    split,
    struct,
    to_json,
    when,
)

from tillcast.llm.archive_files import make_member_reader, new_file
from tillcast.llm.frames import (
    repartition_for_compute,
    batch_rows,
    map_stream,
    iter_rows,
)
from tillcast.llm.warc import CAPTURE_SCHEMA
from tillcast.sources.storage import qualify_path, write_table

BLOCK_LINES = 1_000
PART_LINES = 2_000_000
MAX_PARTS = 20_000
# Directory keys are truncated to this length to bound directory size; blocks store full keys.
DIRECTORY_KEY_CHARS = 200
ENTRY_SCHEMA = "first string, last string, file string, offset long, length long"
MAX_UNICODE_CHAR = "\U0010ffff"
# Captures the host, port, path and query of a URL.
URL_PATTERN = (
    r"(?s)^(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#]*@)?"
    r"([^/?#]*?)\.?(:\d*)?(?=[/?#]|\z)/?([^?#]*)\??([^#]*)"
)


def url_key(url: Column | str) -> Column:
    """Canonicalise a URL into a SURT-style sort key.

    For example, `https://www.Example.com:443/a?y=2&x=1#top` becomes `com,example)/a?x=1&y=2`.
    """
    host, port, path, query = (
        regexp_extract(lower(url), URL_PATTERN, group) for group in range(1, 5)
    )
    labels = reverse(split(regexp_replace(host, r"^www\d*\.", ""), r"\."))
    sorted_query = concat(lit("?"), array_join(sort_array(split(query, "&")), "&"))
    return concat(
        array_join(labels, ","),
        when(port.isin(":", ":80", ":443"), "").otherwise(port),
        lit(")/"),
        path,
        when(query == "", "").otherwise(sorted_query),
    )


def build_index(
    captures: DataFrame,
    folder: str,
    block_lines: int = BLOCK_LINES,
    part_lines: int = PART_LINES,
) -> None:
    """Write the capture index to `index/` and the `index_parts` table in the archive folder.

    File and offset break ties, so the captures of a very frequent URL can span multiple parts.
    """
    spark = captures.sparkSession
    index_path = qualify_path(spark, f"{folder}/index")
    num_captures = captures.count()
    min_parts = min(spark.sparkContext.defaultParallelism, num_captures // block_lines)
    num_parts = min(max(math.ceil(num_captures / part_lines), min_parts, 1), MAX_PARTS)

    def write_blocks(batches):
        lines = iter_rows(batches)
        for first_line in lines:
            directory, lines = [], chain([first_line], lines)
            with new_file(index_path, ".cdx.gz") as append:
                while block := list(islice(lines, block_lines)):
                    key_range = (
                        key[:DIRECTORY_KEY_CHARS] for key, _ in (block[0], block[-1])
                    )
                    text = "".join(f"{key} {capture}\n" for key, capture in block)
                    directory.append((*key_range, *append(text.encode())))
            with new_file(index_path, ".idx.gz") as append:
                location = append(json.dumps(directory).encode())
            yield from batch_rows([(directory[0][0], directory[-1][1], *location)])

    sort_cols = ("key", "file", "offset")
    line = to_json(struct("*")).alias("line")
    keyed = captures.select(url_key("url").alias("key"), "file", "offset", line)
    ordered = keyed.repartitionByRange(num_parts, *sort_cols).sortWithinPartitions(
        *sort_cols
    )
    entries = map_stream(ordered.select("key", "line"), write_blocks, ENTRY_SCHEMA)
    write_table(entries, f"{folder}/index_parts", mode="error")


def find_captures(urls: DataFrame, folder: str, match: str = "exact") -> DataFrame:
    """Return the captures matching each distinct `url`, with their `key` and lookup key (`asked`).

    `match` is "exact", "prefix" (everything under the URL) or "domain" (its host and subdomains).
    URLs are deduplicated by lookup key. Null and unknown URLs return no rows.
    """
    spark, key = urls.sparkSession, url_key("url")
    host = regexp_extract(key, "^[^):]*", 0)
    # In a key, the host is followed by a path, subdomain or port separator.
    domain_prefixes = explode(array(*(concat(host, lit(sep)) for sep in "),:")))
    lower_bounds = {"exact": key, "prefix": key, "domain": domain_prefixes}
    if match not in lower_bounds:
        raise ValueError(f"match must be one of {', '.join(lower_bounds)}")
    index_path = qualify_path(spark, f"{folder}/index")
    parts = sorted(
        map(
            tuple,
            spark.read.schema(ENTRY_SCHEMA).parquet(f"{folder}/index_parts").collect(),
        )
    )

    def search_directories(batches):
        read = make_member_reader(index_path)
        load_directory = lru_cache(2)(lambda *location: json.loads(read(*location)))
        for batch in batches:
            ranges_by_block = defaultdict(list)
            for key_range in iter_rows([batch]):
                for part in _find_overlapping_entries(parts, *key_range):
                    for block in _find_overlapping_entries(
                        load_directory(*part), *key_range
                    ):
                        ranges_by_block[block].append(key_range)
            yield from batch_rows(
                (*block, ranges) for block, ranges in ranges_by_block.items()
            )

    def search_blocks(batches):
        read = make_member_reader(index_path)
        for *location, ranges in iter_rows(batches):
            lines = [
                line.split(" ", 1) for line in read(*location).decode().split("\n")[:-1]
            ]
            keys = [key for key, _ in lines]
            yield from batch_rows(
                (low, *line)
                for low, high in ranges
                for line in lines[bisect_left(keys, low) : bisect_right(keys, high)]
            )

    lookup_keys = (
        urls.filter("url IS NOT NULL")
        .select(lower_bounds[match].alias("low"))
        .distinct()
    )
    upper_bound = concat("low", lit("" if match == "exact" else MAX_UNICODE_CHAR))
    blocks = map_stream(
        lookup_keys.orderBy("low").withColumn("high", upper_bound),
        search_directories,
        "file string, offset long, length long, spans array<array<string>>",
    )
    # A single prefix can match any number of blocks, so repartition to avoid skew.
    repartitioned = repartition_for_compute(blocks, "file", "offset")
    matches = map_stream(
        repartitioned, search_blocks, "asked string, key string, line string"
    )
    return matches.withColumn("line", from_json("line", CAPTURE_SCHEMA)).select(
        "asked", "key", "line.*"
    )


def _find_overlapping_entries(entries: list, low: str, high: str) -> list[tuple]:
    """Return (file, offset, length) for each sorted entry whose key range overlaps [low, high]."""
    start = bisect_left(entries, low[:DIRECTORY_KEY_CHARS], key=itemgetter(1))
    stop = bisect_right(entries, high[:DIRECTORY_KEY_CHARS], key=itemgetter(0))
    return [tuple(entry[2:]) for entry in entries[start:stop]]
