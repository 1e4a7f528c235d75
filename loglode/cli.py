"""Command-line interface with one subcommand per file-to-file job."""

from argparse import (
    ArgumentDefaultsHelpFormatter,
    ArgumentParser,
    ArgumentTypeError,
    Namespace,
)
from collections.abc import Callable, Collection, Sequence
from functools import reduce
from pkgutil import resolve_name

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglode.functions.metrics import METRICS, MetricLike
from loglode.operators.clustering.dbscan import DbscanSettings
from loglode.operators.logs.syslog import LogCalendar
from loglode.operators.logs.templates import TemplateSettings
from loglode.operators.logs.terms import VOCABULARY_SIZE
from loglode.operators.spatial.extent import BUCKETS
from loglode.plans import point_jobs
from loglode.plans.comparison import compare_methods
from loglode.plans.digest import digest_logs
from loglode.plans.held_out import score_held_out
from loglode.plans.mining import ALGORITHMS, METHODS, MiningSettings, mine_logs
from loglode.plans.structuring import structure_logs
from loglode.session import build_session
from loglode.sources.files import require_absent
from loglode.sources.text_files import LineSource

# Lowercase aliases for algorithm and method names.
_ALIASES = {"onlinelda": "lda_online", "emlda": "lda_em", "dbscandirect": "leader"}

# Type and help text for each option that maps to the MiningSettings field of the same name.
_MINING_OPTION_SPECS = {
    "k": (int, "number of topics or k-means centers"),
    "iterations": (int, "iterations of topic learning, and the most of k-means"),
    "seed": (int, "seed of every random choice"),
    "line_prior": (float, "smoothing of a line's topic mix"),
    "term_prior": (float, "smoothing of a topic's terms"),
    "checkpoint_dir": (
        str,
        "folder in which topic learning saves its state and from which it resumes",
    ),
    "checkpoint_interval": (int, "iterations between two saves"),
    "hash_buckets": (int, "length of the TF-IDF vectors"),
    "components": (int, "principal components to reduce the TF-IDF vectors to"),
    "leader_threshold": (float, "squared distance below which a line follows a leader"),
    "metric_name": (str, "name of the exported metric"),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected job. ``spark-submit`` or ``--master`` sets the Spark master."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    try:
        spark = build_session(f"loglode {args.command}", args.master)
        args.run(
            spark,
            spark.read.parquet(*args.inputs) if args.parquet else args.inputs,
            args,
        )
    except (ValueError, FileExistsError, AnalysisException) as error:
        parser.exit(1, f"loglode: {error}\n")


def _run_mine(spark: SparkSession, inputs: LineSource, args: Namespace) -> None:
    settings = MiningSettings(
        algorithm=args.algorithm,
        method=args.method,
        calendar=LogCalendar(args.year, args.zone) if args.year else None,
        vocabulary_size=None if args.vocabulary_size < 0 else args.vocabulary_size,
        strip_header=args.strip_header,
        density=DbscanSettings(
            args.eps, args.min_pts, args.distance, args.border_as_noise
        ),
        tfidf_series=args.tfidf_series,
        **{name: getattr(args, name) for name in _MINING_OPTION_SPECS},
    )
    mine_logs(spark, inputs, args.output, args.job_name, settings, args.stopwords)


def _run_score(spark: SparkSession, inputs: LineSource, args: Namespace) -> None:
    require_absent(spark, *filter(None, [args.drift]))
    test = args.test
    if args.parquet:
        tables = (
            spark.read.parquet(path).select(
                "line_id", "line", F.lit(path).alias("corpus")
            )
            for path in set(test)
        )
        test = reduce(DataFrame.union, tables)
    scores = score_held_out(spark, inputs, test, args.k, args.output)
    if args.drift:
        scores.drift().orderBy("corpus", "cluster_id").write.json(args.drift)


def _run_digest(spark: SparkSession, inputs: LineSource, args: Namespace) -> None:
    digest_logs(spark, inputs, args.output, args.k, args.stopwords)


def _run_templates(spark: SparkSession, inputs: LineSource, args: Namespace) -> None:
    structure_logs(
        spark, inputs, args.output, TemplateSettings(least_share=args.least_share)
    )


def _run_compare(spark: SparkSession, inputs: LineSource, args: Namespace) -> None:
    compare_methods(spark, inputs, args.output, args.stopwords)


def _run_dbscan(spark: SparkSession, inputs: LineSource, args: Namespace) -> None:
    point_jobs.cluster_point_file(
        spark,
        inputs,
        args.output,
        args.eps,
        args.min_pts,
        args.distance,
        args.border_as_noise,
        args.silhouettes,
    )


def _run_nearest_histogram(
    spark: SparkSession, inputs: LineSource, args: Namespace
) -> None:
    point_jobs.nearest_neighbor_histogram(
        spark, inputs, args.output, args.distance, args.buckets
    )


def _run_count_histogram(
    spark: SparkSession, inputs: LineSource, args: Namespace
) -> None:
    point_jobs.neighbor_count_histogram(
        spark, inputs, args.output, args.eps, args.distance, args.buckets
    )


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        "loglode", description="Log mining and density clustering on Spark."
    )
    parser.add_argument("--master", help="Spark master URL")
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str,
        run: Callable[[SparkSession, LineSource, Namespace], None],
        help_text: str,
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=help_text, formatter_class=ArgumentDefaultsHelpFormatter
        )
        subparser.add_argument(
            "inputs", nargs="+", help="text files, folders or glob patterns"
        )
        subparser.add_argument(
            "--output",
            required=True,
            help="where to write; nothing is ever overwritten",
        )
        subparser.add_argument(
            "--parquet",
            action="store_true",
            help="read tables of an id and a line instead of text",
        )
        subparser.set_defaults(run=run)
        return subparser

    mine = add_command(
        "mine",
        _run_mine,
        "cluster log lines, name the clusters and export a metric series",
    )
    _add_mining_options(mine)
    _add_density_options(mine, DbscanSettings.eps, DbscanSettings.min_pts)

    score = add_command(
        "score",
        _run_score,
        "assign new log lines to the TF-IDF k-means clusters of the inputs",
    )
    score.add_argument(
        "--test",
        required=True,
        nargs="+",
        action="extend",
        help="files or folders of lines to assign",
    )
    score.add_argument(
        "--k", type=int, default=MiningSettings.k, help="number of centers"
    )
    score.add_argument(
        "--drift", help="where to write how each test path fills and fits each cluster"
    )

    digest = add_command(
        "digest",
        _run_digest,
        "condense log lines into one example for each of many fine clusters",
    )
    digest.add_argument(
        "--k",
        type=int,
        help="most examples; by default a tenth of the lines, up to 20,000",
    )
    compare = add_command(
        "compare",
        _run_compare,
        "score six mining methods by how well they follow the kinds of message",
    )
    for subparser in (digest, compare):
        subparser.add_argument("--stopwords", help="text file of words to ignore")

    templates = add_command(
        "templates",
        _run_templates,
        "split log lines into discovered templates and their parameters",
    )
    help_text = "share of all lines that a template of its own needs"
    templates.add_argument(
        "--least-share",
        type=float,
        default=TemplateSettings.least_share,
        help=help_text,
    )

    dbscan = add_command(
        "dbscan", _run_dbscan, "find density clusters among comma-separated points"
    )
    dbscan.add_argument(
        "--silhouettes",
        action="store_true",
        help="also report how well the clusters stand apart",
    )
    _add_density_options(dbscan)

    nearest_hist = add_command(
        "nearest-histogram",
        _run_nearest_histogram,
        "chart nearest-neighbor distances, to choose eps",
    )
    count_hist = add_command(
        "count-histogram",
        _run_count_histogram,
        "chart the points within eps of each, to choose min-pts",
    )
    count_hist.add_argument(
        "--eps", type=float, required=True, help="radius of a neighborhood"
    )
    for subparser in (nearest_hist, count_hist):
        subparser.add_argument(
            "--buckets", type=int, default=BUCKETS, help="number of buckets"
        )
        _add_distance_option(subparser)
    return parser


def _add_mining_options(parser: ArgumentParser) -> None:
    parser.add_argument("--job-name", default="mining", help="subfolder of the output")
    parser.add_argument(
        "--algorithm",
        type=_make_choice_validator(ALGORITHMS),
        default="lda_online",
        help=", ".join(ALGORITHMS),
    )
    parser.add_argument(
        "--method",
        type=_make_choice_validator(METHODS),
        help=f"{', '.join(METHODS)}; else the algorithm's own",
    )
    parser.add_argument(
        "--year", type=int, help="year of the logs, needed for a time series"
    )
    parser.add_argument("--zone", default="UTC", help="time zone of the logs")
    parser.add_argument("--stopwords", help="text file of words to ignore")
    parser.add_argument(
        "--vocabulary-size",
        type=int,
        default=VOCABULARY_SIZE,
        help="terms for topics; -1 keeps all",
    )
    parser.add_argument(
        "--strip-header", action="store_true", help="take no terms from the header"
    )
    parser.add_argument(
        "--tfidf-series",
        action="store_true",
        help="export labels and a series for tfidf too",
    )
    for name, (arg_type, help_text) in _MINING_OPTION_SPECS.items():
        flag = f"--{name.replace('_', '-')}"
        parser.add_argument(
            flag, type=arg_type, default=getattr(MiningSettings, name), help=help_text
        )


def _add_density_options(
    parser: ArgumentParser, eps: float | None = None, min_pts: int | None = None
) -> None:
    """Add the DBSCAN options. ``eps`` and ``min_pts`` are defaults; if omitted, those options are required."""
    parser.add_argument(
        "--eps",
        type=float,
        default=eps,
        required=not eps,
        help="radius of a neighborhood",
    )
    parser.add_argument(
        "--min-pts",
        type=int,
        default=min_pts,
        required=not min_pts,
        help="points that make a core",
    )
    parser.add_argument(
        "--border-as-noise", action="store_true", help="cluster only core points"
    )
    _add_distance_option(parser)


def _add_distance_option(parser: ArgumentParser) -> None:
    help_text = f"{', '.join(METRICS)}, or your own function or Metric as module:name"
    parser.add_argument(
        "--distance", type=_distance, default="euclidean", help=help_text
    )


def _make_choice_validator(choices: Collection[str]) -> Callable[[str], str]:
    def validate_choice(text: str) -> str:
        choice = _ALIASES.get(text.lower(), text.lower())
        if choice not in choices:
            raise ArgumentTypeError(f"choose from {', '.join(choices)}")
        return choice

    return validate_choice


def _distance(text: str) -> MetricLike:
    return resolve_name(text) if ":" in text else _make_choice_validator(METRICS)(text)
