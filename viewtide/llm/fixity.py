"""Audit replicas of WARC files with Merkle trees.

Each file's records are hashed, then grouped into ranges by start offset, then into progressively
wider ranges up to a single root. Replicas with equal roots hold the same bytes. Where roots differ,
the audit traverses only the mismatched branches, so it shuffles nodes near the corruption, not the
whole archive. Trees are small and can be built next to each replica, then stored and compared.
"""

import hashlib
import re
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import cache, reduce
from io import BufferedReader, BytesIO
from itertools import islice
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    get,
    lit,
    lower,
    size,
    sort_array,
    struct,
    substr,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from viewtide.llm.batches import SLICE_ROWS, map_batches
from viewtide.llm.warc import split_archive, hash_raw_segment
from viewtide.sources.storage import (
    broadcast_if_small,
    qualify_path,
    create_scratch_dir,
)

RANGE_BYTES = 32 * 1024
FAN_OUT = 16
# Level 0 has the records, and level 1 the narrowest ranges. A root has one child per 128 MB.
ROOT_LEVEL = 5

_BUFFER_BYTES = 4 * 1024 * 1024
_TASK_BYTES = 64 * 1024 * 1024
_FILES_PER_TASK = 1024
_TREE_SCHEMA = pa.schema(
    {
        "replica": pa.string(),
        "file": pa.string(),
        "level": pa.int32(),
        "node": pa.int64(),
        "parent": pa.int64(),
        "digest": pa.binary(),
        "length": pa.int64(),
        "n_records": pa.int64(),
        "n_damaged": pa.int64(),
        "record_id": pa.string(),
        "repeat": pa.int32(),
        "uri": pa.string(),
    }
)


class _MerkleNode(NamedTuple):
    """A tree node. `node` is a record offset or range index; `repeat` counts an id's prior occurrences."""

    level: int
    node: int
    parent: int
    digest: bytes
    length: int
    n_records: int
    n_damaged: int
    record_id: str | None = None
    repeat: int | None = None
    uri: str | None = None


def hash_replicas(spark: SparkSession, folders: Mapping[str, str]) -> DataFrame:
    """Build a Merkle tree for each WARC file under each replica's folder, keyed by relative path.

    Spark lists the files and distributes them round-robin. Tasks stream them through Arrow's file
    systems (local, HDFS, S3, GCS and Azure) and retain only the current file's record ids, so files
    and records can be any size. Spark skips empty files, so they are treated as missing.
    """
    uris = {
        replica: _to_arrow_uri(qualify_path(spark, folder))
        for replica, folder in folders.items()
    }

    def hash_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        resolve_uri = cache(FileSystem.from_uri)
        for batch in batches:
            for replica, file_name in zip(*batch.to_pydict().values(), strict=True):
                file_system, folder = resolve_uri(uris[replica])
                raw_file = file_system.open_input_file(f"{folder}/{file_name}")
                with BufferedReader(raw_file, _BUFFER_BYTES) as file:
                    yield from _iter_tree_batches(replica, file_name, file)

    file_names = _repartition_file_names(_read_replica_files(spark, folders))
    return map_batches(file_names, hash_files, from_arrow_schema(_TREE_SCHEMA))


def read_replicas(spark: SparkSession, folders: Mapping[str, str]) -> DataFrame:
    """Read the WARC files under each replica's folder, as `replica`, relative `file` and `content`.

    Use with `build_merkle_trees` for storage that only Spark can access. Each task loads a whole
    file into memory (2 GB limit), so prefer `hash_replicas` where possible.
    """
    return _read_replica_files(spark, folders).select("replica", "file", "content")


def build_merkle_trees(archives: DataFrame) -> DataFrame:
    """Hash each `content` into the Merkle tree nodes for its `replica` and `file`.

    Rows with a null in these columns are dropped, and other columns are ignored.
    """

    def hash_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for replica, file_name, content in zip(*batch.columns, strict=True):
                yield from _iter_tree_batches(
                    replica.as_py(), file_name.as_py(), BytesIO(content.as_py())
                )

    contents = archives.select("replica", "file", "content").dropna()
    return map_batches(contents, hash_files, from_arrow_schema(_TREE_SCHEMA))


def audit_replicas(trees: DataFrame, replicas: Sequence[str]) -> DataFrame:
    """Audit every file in the given replicas, returning one row per finding with the file's `root`.

    | `status`       | Meaning                                                                |
    | -------------- | ---------------------------------------------------------------------- |
    | `intact`       | No issues were found in this replica's file                            |
    | `file_missing` | Only other replicas have the file                                      |
    | `corrupt`      | The bytes at `offset` are not a valid record                           |
    | `missing`      | Another replica has a valid record, at `offset`, that this one lacks   |
    | `altered`      | The record is valid, but most replicas have other bytes under its id   |
    | `disputed`     | Valid copies of the record differ, and no version has a majority       |
    | `moved`        | The record is the same, but not at an offset that most replicas share  |

    `repair_from` is the first replica with the majority version, if there is one. Corruption is
    reported even if all replicas share it. Duplicate rows in `trees` are ignored.
    """
    spark = trees.sparkSession
    replicas = sorted(set(replicas))
    trees_path = f"{create_scratch_dir(spark)}/trees"
    trees.where(col("replica").isin(replicas)).write.partitionBy("level").parquet(
        trees_path
    )
    nodes = spark.read.schema(trees.schema).parquet(trees_path)

    roots = nodes.where(col("level") == ROOT_LEVEL)
    roots = roots.select(
        "replica", "file", lower(F.hex("digest")).alias("root"), "n_records"
    )
    expected_files = (
        roots.select("file")
        .distinct()
        .withColumn("replica", _explode_replicas(replicas))
    )
    files = expected_files.join(roots.distinct(), ["replica", "file"], "left")
    findings = _classify_suspect_records(
        find_suspect_records(nodes, len(replicas)), replicas
    )
    findings = findings.withColumn("exists", lit(True))
    files = files.withColumn("exists", col("root").isNotNull())
    report = files.join(findings, ["replica", "file", "exists"], "left")
    default_status = when(col("exists"), "intact").otherwise("file_missing")
    return report.withColumn("status", coalesce("status", default_status)).drop(
        "exists"
    )


def find_suspect_records(nodes: DataFrame, replica_count: int) -> DataFrame:
    """Traverse top-down and return the records in mismatched, missing or corrupt level-1 ranges."""
    is_suspect = (
        (F.min("digest") != F.max("digest"))
        | (size(collect_set("replica")) < replica_count)
        | (F.max("n_damaged") > 0)
    )
    frontier = nodes.where(col("level") == ROOT_LEVEL)
    for level in reversed(range(ROOT_LEVEL)):
        compared = frontier.groupBy("file", "node").agg(is_suspect.alias("is_suspect"))
        suspect_parents = compared.where("is_suspect").select(
            "file", col("node").alias("parent")
        )
        children = nodes.where(col("level") == level)
        frontier = children.join(
            broadcast_if_small(suspect_parents), ["file", "parent"], "left_semi"
        )
    return frontier.withColumnRenamed("node", "offset").distinct()


def _classify_suspect_records(
    suspects: DataFrame, replicas: Sequence[str]
) -> DataFrame:
    """Compare each record's valid copies, and match corrupt segments to missing records by offset."""
    record_copy = struct("replica", "digest", "offset", "length")
    valid_copies = suspects.where(col("n_damaged") == 0)
    records = valid_copies.groupBy("file", "record_id", "repeat").agg(
        F.min("uri").alias("uri"), sort_array(collect_list(record_copy)).alias("copies")
    )
    replica_copy = get(
        F.filter("copies", lambda copy: copy["replica"] == col("replica")), 0
    )
    majority_by_digest = _majority_copy("digest")
    majority_by_offset = _majority_copy("offset")
    status = (
        when(replica_copy.isNull(), "missing")
        .when(majority_by_digest.isNull(), "disputed")
        .when(replica_copy["digest"] != majority_by_digest["digest"], "altered")
        .when(~replica_copy["offset"].eqNullSafe(majority_by_offset["offset"]), "moved")
    )
    reported_copy = coalesce(replica_copy, majority_by_digest, get("copies", 0))
    classified = records.withColumn("replica", _explode_replicas(replicas)).select(
        "replica",
        "file",
        status.alias("status"),
        reported_copy["offset"].alias("offset"),
        reported_copy["length"].alias("length"),
        "record_id",
        "uri",
        when(status == "moved", majority_by_offset)
        .otherwise(majority_by_digest)["replica"]
        .alias("repair_from"),
    )

    corrupt_segments = suspects.where(col("n_damaged") > 0).select(
        "replica",
        "file",
        lit("missing").alias("status"),
        "offset",
        col("length").alias("span"),
    )
    findings = classified.dropna(subset="status").join(
        corrupt_segments, corrupt_segments.columns[:-1], "full"
    )
    final_status = when(col("span").isNull(), col("status")).otherwise("corrupt")
    return findings.withColumns(
        {"status": final_status, "length": coalesce("span", "length")}
    ).drop("span")


def _majority_copy(field: str) -> Column:
    """Return the first of the `copies` whose `field` value is shared by more than half of them."""

    def has_majority(copy: Column) -> Column:
        matching_copies = F.filter("copies", lambda other: other[field] == copy[field])
        return 2 * size(matching_copies) > size("copies")

    return get(F.filter("copies", has_majority), 0)


def _explode_replicas(replicas: Sequence[str]) -> Column:
    return explode(lit(list(replicas)).cast("array<string>"))


def _read_replica_files(spark: SparkSession, folders: Mapping[str, str]) -> DataFrame:
    def read_replica(replica: str, folder: str) -> DataFrame:
        reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
        files = reader.option("pathGlobFilter", "*.{warc,warc.gz}").load(folder)
        relative_path = substr("path", lit(len(qualify_path(spark, folder)) + 2))
        return files.withColumns({"replica": lit(replica), "file": relative_path})

    return reduce(DataFrame.union, (read_replica(*item) for item in folders.items()))


def _repartition_file_names(files: DataFrame) -> DataFrame:
    """Repartition the file names based on the number of files and their actual total size.

    Spark's scan adds a 4 MB open cost per file. Small files would therefore create many short
    tasks, each of which starts Python and writes its own Parquet file for every tree level.
    """
    parallelism = files.sparkSession.sparkContext.defaultParallelism
    file_listing = files.select("replica", "file", "length").coalesce(parallelism)
    file_count, total_bytes = file_listing.select(count("*"), F.sum("length")).first()
    partition_count = max(
        min(parallelism, file_count),
        (total_bytes or 0) // _TASK_BYTES,
        file_count // _FILES_PER_TASK,
    )
    return file_listing.select("replica", "file").repartition(
        min(partition_count, file_count) or 1
    )


def _to_arrow_uri(hadoop_path: str) -> str:
    """Convert a Hadoop path to an Arrow URI by mapping `s3a:` to `s3:` and percent-encoding it."""
    return quote(re.sub("^s3a:", "s3:", hadoop_path), safe=":/@")


def _iter_tree_batches(
    replica: str, file_name: str, file: BinaryIO
) -> Iterator[pa.RecordBatch]:
    nodes = reduce(_add_branch_nodes, range(1, ROOT_LEVEL + 1), _iter_leaf_nodes(file))
    while rows := [(replica, file_name, *node) for node in islice(nodes, SLICE_ROWS)]:
        yield pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(_TREE_SCHEMA)))


def _iter_leaf_nodes(file: BinaryIO) -> Iterator[_MerkleNode]:
    id_counts: Counter[str | None] = Counter()
    for segment in split_archive(file):
        offset, end, headers = segment
        common_fields = (
            0,
            offset,
            offset // RANGE_BYTES,
            hash_raw_segment(file, segment),
            end - offset,
        )
        if headers is None:
            yield _MerkleNode(*common_fields, n_records=0, n_damaged=1)
        else:
            record_id = headers.get("warc-record-id")
            uri = headers.get("warc-target-uri")
            yield _MerkleNode(
                *common_fields, 1, 0, record_id, id_counts[record_id], uri
            )
            id_counts[record_id] += 1


def _add_branch_nodes(
    nodes: Iterator[_MerkleNode], level: int
) -> Iterator[_MerkleNode]:
    """Yield the input nodes, plus each branch node at `level` as soon as its children are complete."""
    branch_index, children = 0, []
    for node in nodes:
        yield node
        if node.level == level - 1:
            if children and node.parent != branch_index:
                yield _make_branch_node(level, branch_index, children)
                children = []
            branch_index = node.parent
            children.append(node)
    if children or level == ROOT_LEVEL:
        yield _make_branch_node(level, branch_index, children)


def _make_branch_node(
    level: int, branch_index: int, children: list[_MerkleNode]
) -> _MerkleNode:
    serialized_children = b"".join(
        child.node.to_bytes(8) + child.digest for child in children
    )
    return _MerkleNode(
        level,
        branch_index,
        branch_index // FAN_OUT if level < ROOT_LEVEL - 1 else 0,
        hashlib.sha256(bytes([level]) + serialized_children).digest(),
        sum(child.length for child in children),
        sum(child.n_records for child in children),
        sum(child.n_damaged for child in children),
    )
