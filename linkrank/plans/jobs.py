"""File-to-file batch jobs: rank an edge-list folder, sort a CSV export.

Each job reads its input paths, writes its output path and returns the
written result read back, so a caller sees exactly what landed on disk.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from linkrank.operators.audit import split_rejects
from linkrank.operators.edges import edges_from_lines
from linkrank.operators.readings import split_readings
from linkrank.operators.sorting import pin, require_columns, sort_rows, with_positions
from linkrank.plans.pagerank import (
    DEFAULT_CHECKPOINT_EVERY,
    DEFAULT_ITERATIONS,
    MARK_FROM_ITERATIONS,
    iterate,
    prepare_graph,
)
from linkrank.plans.reports import explained_ranks
from linkrank.sources import fs
from linkrank.sources.csv import read_csv_table, read_rank_csv, write_csv_table, write_rank_csv
from linkrank.sources.text import read_lines

# Sort keys of the device export, compared as text.
EXPORT_SORT_KEYS = ("cca2", "timestamp")

# Rows the sort job prints before writing.
PREVIEW_ROWS = 20

# Run modes of the rank job (see :func:`rank_job_mode`).
PLAIN, PARTITIONED, CACHED, GROUPED_DEDUP = MODES = ("plain", "partitioned", "cached", "grouped")


def rank_job(
    spark: SparkSession,
    input_path: str | list[str],
    output_path: str,
    *,
    iterations: int = DEFAULT_ITERATIONS,
    multigraph: bool = False,
    input_partitions: int | None = None,
    edge_partitions: int | None = None,
    cache: bool = True,
    grouped_dedup: bool = False,
    state_dir: str | None = None,
    checkpoint_every: int | None = None,
    on_iteration: Callable[[int], None] | None = None,
) -> DataFrame:
    """Rank the nodes of text edge-list files and write ``node,rank`` CSV.

    Reads every line of every file under ``input_path``, drops comment, blank
    and one-token lines, ranks for ``iterations`` fixed steps and writes CSV
    with a ``node,rank`` header to ``output_path``, replacing what it held.
    Returns the written ranks read back (``rank`` as double).

    ``input_partitions`` spreads the raw lines before parsing; ``edge_partitions``
    overrides the number of partitions of the arranged graph, which otherwise
    follows from the number of edges; ``cache`` holds the arranged graph in memory for all iterations and releases it only after
    the output is written; ``grouped_dedup`` removes repeated targets within
    each source's group; ``state_dir`` saves every iteration and resumes from
    the last saved one; ``checkpoint_every`` cuts the lineage periodically.
    By default a held graph is checkpointed every few iterations, while a job
    without the cache runs as one plan in which Spark reuses the arranged
    edges' shuffle output (each checkpoint would re-read the input).
    """
    raw = read_lines(spark, input_path)
    lines = raw.repartition(input_partitions) if input_partitions else raw
    graph = prepare_graph(
        edges_from_lines(lines),
        multigraph=multigraph,
        grouped_dedup=grouped_dedup,
        partitions=edge_partitions,
        cache=cache,
        mark_onward=state_dir is None and iterations >= MARK_FROM_ITERATIONS,
    )
    with graph:
        ranks = iterate(
            graph,
            iterations,
            state_dir=state_dir,
            checkpoint_every=checkpoint_every or (DEFAULT_CHECKPOINT_EVERY if cache else None),
            on_iteration=on_iteration,
        )
        write_rank_csv(ranks, output_path)
    return read_rank_csv(spark, output_path)


def rank_job_mode(
    spark: SparkSession,
    mode: str,
    input_path: str,
    output_path: str,
    *,
    iterations: int = DEFAULT_ITERATIONS,
    input_partitions: int | None = None,
    **options,
) -> DataFrame:
    """The rank job by run mode, as the command-line entry point offers it.

    ``plain``; ``partitioned``: the input lines spread over ``input_partitions`` first;
    ``cached``: spread likewise, and the graph held in memory; ``grouped``: repeated
    targets removed within each source's group.  Without ``input_partitions`` the lines
    stay as they are read.  Every mode gives the same ranks.
    """
    settings = {
        PLAIN: {"cache": False},
        PARTITIONED: {"cache": False, "input_partitions": input_partitions},
        CACHED: {"cache": True, "input_partitions": input_partitions},
        GROUPED_DEDUP: {"cache": False, "grouped_dedup": True},
    }
    if mode not in settings:
        raise ValueError(f"unknown mode {mode}; expected one of {', '.join(MODES)}")
    return rank_job(
        spark, input_path, output_path, iterations=iterations, **{**settings[mode], **options}
    )


def legacy_rank_job(
    spark: SparkSession,
    input_path: str | list[str],
    output_path: str,
    *,
    iterations: int = DEFAULT_ITERATIONS,
    input_partitions: int | None = None,
    cache: bool = False,
    **options,
) -> DataFrame:
    """The older rank job: every repeated edge line carries its own share.

    ``input_partitions`` spreads the input lines before parsing; ``cache`` holds
    edges and degrees in memory.
    """
    return rank_job(
        spark,
        input_path,
        output_path,
        iterations=iterations,
        multigraph=True,
        input_partitions=input_partitions,
        cache=cache,
        **options,
    )


def export_sort_job(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    keys: Sequence[str] = EXPORT_SORT_KEYS,
    preview_rows: int = PREVIEW_ROWS,
    multi_line: bool = True,
) -> DataFrame:
    """Sort a CSV export on ``keys`` as text, show the first rows, write CSV.

    Fails before any work if a key column is missing or ``output_path``
    exists.  Writes headerless CSV part files numbered in sort order (the
    writer trims values' outer spaces).  Returns the sorted rows, unchanged,
    with ``pos``, their 1-based position.

    Quoted values may hold line breaks, for which one task reads each file whole. Where
    none do, ``multi_line=False`` lets Spark split large files among tasks.
    """
    if fs.exists(spark, output_path):
        raise FileExistsError(f"[PATH_ALREADY_EXISTS] output path {output_path} already exists")
    table = read_csv_table(spark, input_path, multi_line=multi_line)
    require_columns(table, keys)
    ordered = pin(sort_rows(table, keys))
    ordered.show(preview_rows)
    write_csv_table(ordered, output_path, mode="errorifexists", header=False)
    return with_positions(ordered)


def ingest_with_quarantine(
    lines: DataFrame, edges_path: str, quarantine_path: str
) -> DataFrame:
    """Split lines into a distinct-edge table and a quarantine of rejects.

    Writes ``src, dst`` (one row per distinct edge) to ``edges_path`` and the
    rejected lines (``reason``: blank, comment or one_token; other columns
    kept) to ``quarantine_path``, both as Parquet, replacing earlier output.
    Returns the quarantine read back.
    """
    spark = lines.sparkSession
    edges, quarantine = split_rejects(lines)
    edges.select("src", "dst").distinct().write.mode("overwrite").parquet(edges_path)
    quarantine.drop("src", "dst").write.mode("overwrite").parquet(quarantine_path)
    return spark.read.parquet(quarantine_path)


def load_readings(rows: DataFrame, readings_path: str, quarantine_path: str) -> DataFrame:
    """Load an all-text device export into a typed table of distinct readings.

    Rows without a usable reading time go to ``quarantine_path``, unchanged. Both tables
    replace earlier output. Returns the readings read back.
    """
    readings, unusable = split_readings(rows)
    readings.write.mode("overwrite").parquet(readings_path)
    unusable.write.mode("overwrite").parquet(quarantine_path)
    return rows.sparkSession.read.parquet(readings_path)


def explained_rank_job(edges: DataFrame, output_path: str, iterations: int = DEFAULT_ITERATIONS) -> DataFrame:
    """Write every page's rank with the pages behind it, replacing earlier output; read back."""
    with prepare_graph(edges, cache=True) as graph:
        explained_ranks(graph, iterations).write.mode("overwrite").parquet(output_path)
    return edges.sparkSession.read.parquet(output_path)
