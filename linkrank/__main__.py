"""Command line: ``python -m linkrank rank|sort ...`` (or via ``spark-submit``).

    python -m linkrank rank INPUT OUTPUT [--mode plain|partitioned|cached|grouped] [--iterations N]
    python -m linkrank rank INPUT OUTPUT --multigraph
    python -m linkrank sort INPUT OUTPUT [--keys cca2,timestamp]

``rank`` reads edge-list text (a file or a folder) and writes ``node,rank``
CSV; ``sort`` sorts a CSV export and writes headerless CSV, refusing an
existing output folder.
"""

from __future__ import annotations

import argparse

from linkrank.plans import jobs
from linkrank.plans.pagerank import DEFAULT_ITERATIONS
from linkrank.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="linkrank")
    sub = parser.add_subparsers(dest="command", required=True)

    rank = sub.add_parser("rank", help="rank the nodes of edge-list files")
    rank.add_argument("input")
    rank.add_argument("output")
    rank.add_argument("--mode", default=jobs.PLAIN, choices=jobs.MODES)
    rank.add_argument("--iterations", type=int, default=DEFAULT_ITERATIONS)
    rank.add_argument("--partitions", type=int, default=None,
                      help="input partitions of the partitioned and cached modes")
    rank.add_argument("--edge-partitions", type=int, default=None,
                      help="partitions of the arranged graph; by default sized by its edges")
    rank.add_argument("--multigraph", action="store_true",
                      help="let every repeated edge line carry rank")

    sort = sub.add_parser("sort", help="sort a CSV export on text keys")
    sort.add_argument("input")
    sort.add_argument("output")
    sort.add_argument("--keys", default=",".join(jobs.EXPORT_SORT_KEYS))

    sort.add_argument("--single-line", action="store_true",
                      help="no value holds a line break: split large files among tasks")

    args = parser.parse_args(argv)
    spark = build_session(app_name=f"linkrank-{args.command}")
    try:
        if args.command == "rank":
            jobs.rank_job_mode(
                spark, args.mode, args.input, args.output,
                iterations=args.iterations, input_partitions=args.partitions,
                multigraph=args.multigraph, edge_partitions=args.edge_partitions,
            )
        else:
            jobs.export_sort_job(spark, args.input, args.output, keys=args.keys.split(","),
                                 multi_line=not args.single_line)
    finally:
        spark.stop()


if __name__ == "__main__":
    main()
