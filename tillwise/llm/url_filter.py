"""URL filtering against rule lists that may have hundreds of millions of entries.

A rule is a host with an optional path, such as ``example.com`` or ``example.com/shop/``. It matches that host and all
its subdomains when the rule's path is a prefix of the URL's path. A list is compiled into files of sorted 64-bit xxhash
digests stored alongside the full rules. Each executor fetches the files once and its tasks memory-map them, so the
list uses no heap and is shared through the page cache, and the URLs are never shuffled.
"""

from __future__ import annotations

import math
import string
import uuid
from collections.abc import Iterator
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.llm.arrays import expand_ranges
from tillwise.llm.corpus import pack_row, unpack_row
from tillwise.llm.expressions import let
from tillwise.llm.files import new_file
from tillwise.sources.storage import JsonStore

RULES_PER_FILE = 2_000_000
_MANIFEST = "index.json"


@dataclass(frozen=True)
class RuleIndex:
    """A hash-partitioned rule index. A digest maps to ``files[digest % len(files)]``; empty shards are None."""

    files: list[str | None]
    max_labels: int
    path_lengths: list[int]
    digest_bits: int

    @classmethod
    def build(
        cls,
        rules: DataFrame,
        folder: str,
        rules_per_file: int = RULES_PER_FILE,
        digest_bits: int = 64,
    ) -> RuleIndex:
        """Compile a table of ``rule`` and ``verdict`` (allow or block) into a new shared folder, one task per file.

        Null rules and rules without a host are dropped. If a rule is listed with both verdicts, block takes precedence.
        Reducing ``digest_bits`` causes more hash collisions but never changes the result.
        """
        spark, (host, path) = rules.sparkSession, parse_host_and_path(
            F.concat(F.lit("://"), "rule")
        )
        parsed = rules.select(host.alias("host"), path.alias("path"), "verdict").filter(
            "host != ''"
        )
        n_rules, n_invalid, max_labels, path_lengths = parsed.selectExpr(
            "count(*)",
            "count_if((verdict IN ('allow', 'block')) IS NOT TRUE)",
            "coalesce(max(size(split(host, '[.]'))), 1)",
            "sort_array(collect_set(length(path)))",
        ).first()
        if n_invalid:
            raise ValueError(
                f"{n_invalid} rule(s) have a verdict other than allow or block"
            )
        n_files = max(1, math.ceil(n_rules / rules_per_file))
        stem = f"rules-{uuid.uuid4().hex}"

        def write_file(entries: pa.Table) -> pa.Table:
            sorted_entries = (
                entries.drop_columns("file").sort_by("digest").combine_chunks()
            )
            with new_file(folder, f"{stem}-{entries['file'][0]}.arrow") as stream:
                with pa.ipc.new_file(stream, sorted_entries.schema) as writer:
                    writer.write_table(sorted_entries)
            return entries.select(["file"])[:1]

        entries = parsed.groupBy(F.concat("host", "path").alias("rule")).agg(
            F.max("verdict").alias("verdict")
        )
        entries = entries.withColumn("digest", _digest(F.col("rule"), digest_bits))
        by_file = entries.withColumn("file", F.pmod("digest", F.lit(n_files))).groupBy(
            "file"
        )
        written_shards = {
            row.file
            for row in by_file.applyInArrow(write_file, "file bigint").collect()
        }
        files = [
            f"{stem}-{shard_id}.arrow" if shard_id in written_shards else None
            for shard_id in range(n_files)
        ]
        JsonStore(spark, folder).publish(
            _MANIFEST, asdict(cls(files, max_labels, path_lengths, digest_bits))
        )
        return cls.open(spark, folder)

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> RuleIndex:
        """Load an existing index and distribute its files to this session's executors."""
        index = cls(**JsonStore(spark, folder).read(_MANIFEST))
        for name in filter(None, index.files):
            spark.sparkContext.addFile(f"{folder}/{name}")
        return index

    def candidates(self, host: Column, path: Column) -> Column:
        """Generate the candidate rules that would match a URL, with their digests, shortest host first.

        Candidates are limited to the index's maximum host depth and known path lengths.
        """

        def with_digest(rule: Column) -> Column:
            return F.struct(
                rule.alias("rule"), _digest(rule, self.digest_bits).alias("digest")
            )

        def build_candidates(url: Column) -> Column:
            lengths = F.filter(
                F.lit(self.path_lengths or [0]),
                lambda length: length <= F.length(url.path),
            )

            def build_domain_rules(n_labels: Column) -> Column:
                domain = F.array_join(F.slice(url.labels, -n_labels, n_labels), ".")
                return F.transform(
                    lengths,
                    lambda length: F.concat(
                        domain, F.substring(url.path, F.lit(1), length)
                    ),
                )

            depths = F.sequence(
                F.lit(1), F.least(F.size(url.labels), F.lit(self.max_labels))
            )
            return F.transform(
                F.flatten(F.transform(depths, build_domain_rules)), with_digest
            )

        return let(
            F.struct(F.split(host, r"\.").alias("labels"), path.alias("path")),
            build_candidates,
        )

    def longest_rule(self, candidates_col: str) -> Column:
        """Return the longest candidate ``rule`` found in the index and its ``verdict``, or nulls if none matches."""

        @F.arrow_udf("rule string, verdict string")
        def probe(candidate_lists: pa.Array) -> pa.Array:
            return self._choose(candidate_lists)

        return probe(candidates_col)

    def _choose(self, candidates: pa.Array) -> pa.Array:
        """Select the longest matching rule from each URL's candidates, breaking ties by the longer host."""
        rules, digests = candidates.flatten().flatten()
        verdicts = np.full(len(rules), None, object)
        for indices, matched_verdicts in self._confirmed(rules, digests.to_numpy()):
            verdicts[indices] = matched_verdicts.to_numpy(zero_copy_only=False)
        hits = np.flatnonzero(verdicts)
        hits = hits[np.argsort(pc.utf8_length(rules).to_numpy()[hits], kind="stable")]
        best_rank = np.full(len(candidates), -1)
        np.maximum.at(
            best_rank,
            pc.list_parent_indices(candidates).to_numpy()[hits],
            np.arange(len(hits)),
        )
        best_idx = pa.array(hits).take(pa.array(best_rank, mask=best_rank < 0))
        columns = [rules.take(best_idx), pa.array(verdicts, pa.string()).take(best_idx)]
        return pa.StructArray.from_arrays(columns, ["rule", "verdict"])

    def _confirmed(
        self, rules: pa.Array, digests: np.ndarray
    ) -> Iterator[tuple[np.ndarray, pa.Array]]:
        """For each shard, yield the indices and verdicts of the candidates that exactly match a stored rule."""
        shard_ids = digests % len(self.files)
        for shard_id, name in enumerate(self.files):
            if name is None:
                continue
            shard = pa.ipc.open_file(pa.memory_map(SparkFiles.get(name))).get_batch(0)
            keys = shard["digest"].to_numpy()
            probes = np.flatnonzero(shard_ids == shard_id)
            starts = np.searchsorted(keys, digests[probes], "left")
            hits, entries = expand_ranges(
                starts, np.searchsorted(keys, digests[probes], "right") - starts
            )
            is_match = pc.equal(
                shard["rule"].take(entries), rules.take(probes[hits])
            ).to_numpy(zero_copy_only=False)
            yield probes[hits][is_match], shard["verdict"].take(entries[is_match])


def classify_urls(
    df: DataFrame, site_rules: RuleIndex, blocklist: RuleIndex, url_col: str = "url"
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``listed_as`` and ``verdict``, replacing existing columns with those names.

    ``rule`` is the longest match in the manually curated ``site_rules`` for the host as written, and takes precedence.
    Otherwise the verdict comes from ``listed_as``, the longest ``blocklist`` match after stripping any user name, port
    or trailing dot from the host. Unmatched URLs are allowed, including null URLs and those without ``://``, which get
    an empty host and path. Each row is classified independently, including duplicates.
    """
    host, path = parse_host_and_path(F.col(url_col))
    normalized_host = F.regexp_replace(host, r"^.*@|\.?(:\d*+)?$", "")
    candidates = F.struct(
        site_rules.candidates(host, path), blocklist.candidates(normalized_host, path)
    )
    # Spark can't pass expressions containing lambdas to a Python UDF; a generator turns them into plain columns.
    parsed = df.select(pack_row(), host, path, F.inline(F.array(candidates)))
    parsed = parsed.toDF("row", "host", "path", "own", "listed")
    site = site_rules.longest_rule("own")
    entry = blocklist.longest_rule("listed")
    verdict = F.coalesce(site.verdict, entry.verdict, F.lit("allow"))
    return unpack_row(
        parsed,
        host=parsed.host,
        path=parsed.path,
        rule=site.rule,
        listed_as=entry.rule,
        verdict=verdict,
    )


def parse_host_and_path(url: Column) -> tuple[Column, Column]:
    """Extract the ASCII-lowercased host and the path (without query or fragment) after the first ``://``."""
    host, path = (
        F.regexp_extract(F.coalesce(url, F.lit("")), "://([^/?#]*)([^?#]*)", group)
        for group in (1, 2)
    )
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase), path


def _digest(rule: Column, bits: int) -> Column:
    return F.shiftright(F.xxhash64(rule), 64 - bits)
