"""Command-line interface: ``python -m tricorn COMMAND``."""

from __future__ import annotations

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException, SparkRuntimeException
from pyspark.sql import SparkSession

from tricorn.graph import Graph
from tricorn.jobs import edge_files
from tricorn.jobs.triangle_tables import publish_triangle_tables
from tricorn.queries import catalog
from tricorn.session import build_session
from tricorn.sources.edge_files import HiddenFileError
from tricorn.streaming.bursts import FriendingBursts
from tricorn.streaming.feed import event_stream, follow, line_stream
from tricorn.streaming.ingest import EdgeFileIngest, GraphStoreUpsert
from tricorn.streaming.monitors import (
    HourlyActivity,
    MissingReverseEdges,
    MutualFriends,
)
from tricorn.streaming.triangles import NewTriangles, RunningTotals, TriangleEstimate

# Streaming jobs, grouped by whether they update an edge table, only read it, or do not need one.
GRAPH_UPDATE_JOBS = {
    "graph-store": GraphStoreUpsert,
    "totals": RunningTotals,
    "new-triangles": NewTriangles,
}
GRAPH_LOOKUP_JOBS = {"mutual-friends": MutualFriends, "bursts": FriendingBursts}
STANDALONE_JOBS = {
    "edge-files": EdgeFileIngest,
    "missing-reverse": MissingReverseEdges,
    "hourly": HourlyActivity,
    "estimate": TriangleEstimate,
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a command, creating a Spark session if it needs one and none is given."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, query in catalog().items():
            print(f"{name}: {query.__doc__}")
        return
    if args.command == "follow" and args.job not in STANDALONE_JOBS and not args.edges:
        parser.error(f"the job {args.job} needs --edges")
    args.action(spark or build_session(f"tricorn {args.command}"), args)


def run() -> None:
    """Configure logging and run ``main``, reporting input errors without a traceback."""
    logging.basicConfig(format="%(message)s")
    logging.getLogger("tricorn").setLevel(logging.INFO)
    try:
        main()
    except (
        FileExistsError,
        HiddenFileError,
        AnalysisException,
        SparkRuntimeException,
    ) as error:
        raise SystemExit(f"tricorn: {error}") from error


def _count(spark: SparkSession, args: Namespace) -> None:
    edge_files.count_triangles(spark, args.input, args.quarantine)


def _export_graph(spark: SparkSession, args: Namespace) -> None:
    print(
        edge_files.export_graph(
            spark, args.input, args.output, args.overwrite, args.format
        )
    )


def _export_subgraphs(spark: SparkSession, args: Namespace) -> None:
    edge_files.export_subgraphs(spark, args.input, args.output, args.n, args.format)


def _publish(spark: SparkSession, args: Namespace) -> None:
    publish_triangle_tables(
        spark.read.parquet(args.edges), args.output, args.run
    ).show()


def _run_stream(spark: SparkSession, args: Namespace) -> None:
    if args.job in GRAPH_UPDATE_JOBS:
        job = GRAPH_UPDATE_JOBS[args.job](spark, args.output)
        job.start(spark.read.parquet(args.edges))
    elif args.job in GRAPH_LOOKUP_JOBS:
        job = GRAPH_LOOKUP_JOBS[args.job](
            Graph.from_rows(spark.read.parquet(args.edges)), args.output
        )
    else:
        job = STANDALONE_JOBS[args.job](spark, args.output)
    read_stream = line_stream if isinstance(job, EdgeFileIngest) else event_stream
    stream = read_stream(spark, args.inbox, args.files_per_batch)
    follow(
        stream, job.apply, f"{args.output}/checkpoint", args.interval
    ).awaitTermination()


def _run_query(spark: SparkSession, args: Namespace) -> None:
    result = catalog()[args.name](spark, args.tables)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=60)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="tricorn", description="Triangle analytics on Spark.")
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, action: Callable, description: str, **arguments: str
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=description, description=description
        )
        subparser.set_defaults(action=action)
        for argument, help_text in arguments.items():
            subparser.add_argument(argument, help=help_text)
        return subparser

    input_help = "a file or folder of src<TAB>dst lines"
    edges_help = "a Parquet table of src and dst"
    output_help = "the folder for the job's tables"

    count_parser = add_command(
        "count", _count, "print the number of triangles", input=input_help
    )
    count_parser.add_argument(
        "--quarantine", help="set bad lines aside in this folder instead of failing"
    )

    description = "write node and relationship tables"
    graph_parser = add_command(
        "export-graph", _export_graph, description, input=input_help, output=output_help
    )
    graph_parser.add_argument(
        "--overwrite", action="store_true", help="replace an existing export"
    )

    description = "write the triangle subgraphs of some apexes"
    subgraphs_parser = add_command(
        "export-subgraphs",
        _export_subgraphs,
        description,
        input=input_help,
        output=output_help,
    )
    subgraphs_parser.add_argument(
        "-n", type=int, default=1, help="how many apexes, lowest ids first"
    )
    for export_parser in (graph_parser, subgraphs_parser):
        export_parser.add_argument(
            "--format", default="parquet", help="parquet, csv, json or orc"
        )

    description = "write each stage of the count as a table, resuming a stopped run"
    publish_parser = add_command(
        "publish", _publish, description, edges=edges_help, output=output_help
    )
    publish_parser.add_argument(
        "--run", type=int, default=0, help="raise this number for new input"
    )

    stream_parser = add_command(
        "follow", _run_stream, "run a streaming job, resuming where it stopped"
    )
    stream_parser.add_argument(
        "job", choices=[*GRAPH_UPDATE_JOBS, *GRAPH_LOOKUP_JOBS, *STANDALONE_JOBS]
    )
    stream_parser.add_argument(
        "inbox", help="where Parquet files of events, or edge files, arrive"
    )
    stream_parser.add_argument("output", help=output_help)
    stream_parser.add_argument("--edges", help=f"the starting graph, {edges_help}")
    stream_parser.add_argument(
        "--interval", help="keep running and poll this often, as in '1 minute'"
    )
    stream_parser.add_argument(
        "--files-per-batch", type=int, help="take at most this many files at once"
    )

    query_parser = add_command(
        "query", _run_query, "run a ready-made query on a folder of tables"
    )
    query_parser.add_argument(
        "name", choices=catalog(), metavar="name", help="see the list command"
    )
    query_parser.add_argument(
        "tables", help="the folder that holds friendships.parquet and the others"
    )
    query_parser.add_argument(
        "--output", help="write the result here as Parquet instead of showing it"
    )

    subparsers.add_parser("list", help="describe the ready-made queries")
    return parser
