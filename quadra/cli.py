"""Command-line interface. ``python -m quadra --help`` lists the jobs."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from quadra.models.boosted_trees import Boosting
from quadra.models.elastic_net import ElasticNetPenalty
from quadra.models.forecast import DEFAULT_HORIZON
from quadra.operators.timeline import DEFAULT_TRAIN_FRACTION
from quadra.plans.end_to_end import run_end_to_end
from quadra.plans.forecast_job import run_forecast_job
from quadra.plans.panel_job import DEFAULT_PANEL, LISTINGS_IN_BASE_DIR, run_panel_job
from quadra.plans.refresh_job import run_listing_load, run_update_load
from quadra.plans.scoring_job import run_scoring_job
from quadra.plans.training_job import (
    DEFAULT_REPORT_DIR,
    TrainingOptions,
    run_training_job,
)
from quadra.queries.catalog import get_all_queries
from quadra.runtime import session_builder
from quadra.schema import SALE_OFFER, InputError
from quadra.sources.artifacts import DEFAULT_ARTIFACTS_DIR
from quadra.sources.inputs import LISTING_FORMATS, PANEL_FORMATS
from quadra.sources.reports import REPORT_FORMATS
from quadra.sources.tables import write_table
from quadra.streaming.listings import FileIngest


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected job. Exit with a one-line error message on invalid input."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("quadra").setLevel(logging.INFO)
    try:
        args.job(session_builder(f"quadra {args.command}").getOrCreate(), args)
    except InputError as error:
        parser.exit(1, f"quadra {args.command}: {error}\n")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        parser.exit(
            1,
            f"quadra {args.command}: Nothing found at {error.getMessageParameters()['path']}\n",
        )


def _cmd_panel(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build the monthly panel from listings."""
    run_panel_job(
        spark,
        args.input,
        args.output,
        base_dir=args.base_dir,
        month_end=args.month_end,
        **_listing_kwargs(args),
    )


def _cmd_train(spark: SparkSession, args: argparse.Namespace) -> None:
    """Train both models on a panel, report their errors and save the better one."""
    options = _build_training_options(
        args, line=args.line_column, date_format=args.date_format
    )
    result = run_training_job(
        spark, args.input, args.output, args.artifacts_dir, options, args.format
    )
    result.report.by_model.orderBy("rank").show()


def _cmd_run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build the panel and train on it, resuming from the panel after a stop."""
    options = _build_training_options(args)
    result = run_end_to_end(
        spark,
        args.input,
        args.output,
        month_end=args.month_end,
        options=options,
        **_listing_kwargs(args),
    )
    result.report.by_model.orderBy("rank").show()


def _cmd_score(spark: SparkSession, args: argparse.Namespace) -> None:
    """Score every row of a panel with the saved model."""
    run_scoring_job(
        spark, args.input, args.output, args.artifacts_dir, **_panel_format_kwargs(args)
    )


def _cmd_forecast(spark: SparkSession, args: argparse.Namespace) -> None:
    """Forecast each series of a panel beyond its last month."""
    run_forecast_job(
        spark, args.input, args.output, args.months, **_panel_format_kwargs(args)
    )


def _cmd_add_listings(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge one more load of listings into a stored panel and publish it."""
    run_listing_load(
        spark, args.input, args.table, args.label, args.output, **_listing_kwargs(args)
    )


def _cmd_apply_updates(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge restated and new rows into a stored panel and publish it."""
    run_update_load(
        spark,
        args.input,
        args.table,
        args.label,
        args.output,
        initial_panel=args.initial_panel,
    )


def _cmd_ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Append the listings of arriving JSON files to a table, each exactly once."""
    FileIngest(spark, args.output).follow(
        args.input, args.interval, args.files_per_batch
    ).awaitTermination()


def _cmd_query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a ready-made query over a folder of Parquet tables."""
    result_df = get_all_queries()[args.name](spark, args.tables)
    if args.output:
        write_table(result_df, args.output)
    else:
        result_df.show()


def _listing_kwargs(args: argparse.Namespace) -> dict:
    return {"offer": args.offer, "input_format": args.format}


def _panel_format_kwargs(args: argparse.Namespace) -> dict:
    return {
        "line": args.line_column,
        "date_format": args.date_format,
        "input_format": args.format,
    }


def _build_training_options(
    args: argparse.Namespace, **format_kwargs
) -> TrainingOptions:
    return TrainingOptions(
        frac_train=args.frac_train,
        past_only=args.past_only,
        exclude=tuple(args.exclude),
        boosting=Boosting(
            args.max_trees,
            args.learning_rate,
            args.max_depth,
            tolerance=args.tolerance,
            patience=args.patience,
        ),
        penalty=ElasticNetPenalty(args.alpha, args.l1_ratio),
        report_format=args.report_format,
        **format_kwargs,
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="quadra", description="Property price panels and models on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add_command(
        name: str, job: Callable, *option_groups: Callable, **parser_kwargs
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__, **parser_kwargs
        )
        subparser.set_defaults(job=job)
        for add_options in option_groups:
            add_options(subparser)
        return subparser

    panel = add_command(
        "panel", _cmd_panel, _add_listing_options, _add_month_end_option
    )
    source_group = panel.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--input", help="a file or folder of listings")
    source_group.add_argument(
        "--base-dir", help=f"a folder that holds {LISTINGS_IN_BASE_DIR}"
    )
    panel.add_argument(
        "--output",
        default=DEFAULT_PANEL,
        help="folder of CSV parts (default: %(default)s)",
    )

    train = add_command(
        "train",
        _cmd_train,
        _add_panel_options,
        _add_artifacts_dir_option,
        _add_training_options,
    )
    train.add_argument(
        "--output",
        default=DEFAULT_REPORT_DIR,
        help="report folder (default: %(default)s)",
    )

    run = add_command(
        "run",
        _cmd_run,
        _add_listing_options,
        _add_month_end_option,
        _add_training_options,
    )
    run.add_argument("--input", required=True, help="a file or folder of listings")
    run.add_argument(
        "--output", required=True, help="folder for the panel, the report and the model"
    )

    score = add_command(
        "score", _cmd_score, _add_panel_options, _add_artifacts_dir_option
    )
    score.add_argument("--output", required=True, help="table of scores")

    forecast = add_command("forecast", _cmd_forecast, _add_panel_options)
    forecast.add_argument(
        "--months",
        type=int,
        default=DEFAULT_HORIZON,
        help="how far ahead (default: %(default)s)",
    )
    forecast.add_argument("--output", required=True, help="table of forecasts")

    add_listings = add_command(
        "add-listings", _cmd_add_listings, _add_listing_options, _add_load_options
    )
    add_listings.add_argument(
        "--input", required=True, help="a file or folder of listings"
    )

    apply_updates = add_command("apply-updates", _cmd_apply_updates, _add_load_options)
    apply_updates.add_argument(
        "--input", required=True, help="Parquet panel rows, each with an update_no"
    )
    apply_updates.add_argument("--initial-panel", help="a Parquet panel to start from")

    ingest = add_command("ingest", _cmd_ingest)
    ingest.add_argument("--input", required=True, help="the folder in which files land")
    ingest.add_argument(
        "--output", required=True, help="folder for listings, quarantine and progress"
    )
    ingest.add_argument(
        "--interval",
        help="keep running, with a batch every so often, such as '1 minute'",
    )
    ingest.add_argument(
        "--files-per-batch", type=int, help="default: all that are waiting"
    )

    queries = get_all_queries()
    overview = "".join(
        f"\n  {name:27}{inspect.getdoc(query).splitlines()[0]}"
        for name, query in queries.items()
    )
    query = add_command(
        "query",
        _cmd_query,
        epilog=f"queries:{overview}",
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    query.add_argument(
        "name", choices=queries, metavar="NAME", help="one of the queries below"
    )
    query.add_argument(
        "--tables",
        required=True,
        help="the folder with listings.parquet and the other tables",
    )
    query.add_argument(
        "--output", help="table to write the result to (default: show its first rows)"
    )
    return parser


def _add_listing_options(options: argparse.ArgumentParser) -> None:
    options.add_argument(
        "--offer", default=SALE_OFFER, help="offer type to keep (default: %(default)s)"
    )
    options.add_argument(
        "--format", choices=LISTING_FORMATS, help="default: by extension, else json"
    )


def _add_month_end_option(options: argparse.ArgumentParser) -> None:
    options.add_argument(
        "--month-end", action="store_true", help="date each month on its last day"
    )


def _add_panel_options(options: argparse.ArgumentParser) -> None:
    options.add_argument(
        "--input", default=DEFAULT_PANEL, help="the panel (default: %(default)s)"
    )
    options.add_argument(
        "--format", choices=PANEL_FORMATS, help="default: by extension, else csv"
    )
    options.add_argument("--line-column", help="column that gives the row order")
    options.add_argument(
        "--date-format",
        help="Spark datetime pattern, for dates that are not in ISO form",
    )


def _add_artifacts_dir_option(options: argparse.ArgumentParser) -> None:
    options.add_argument(
        "--artifacts-dir",
        default=DEFAULT_ARTIFACTS_DIR,
        help="home of models/ and specs/",
    )


def _add_load_options(options: argparse.ArgumentParser) -> None:
    options.add_argument("--table", required=True, help="folder of the stored panel")
    options.add_argument(
        "--label",
        required=True,
        help="name of this load; a known one is not applied again",
    )
    options.add_argument(
        "--output",
        default=DEFAULT_PANEL,
        help="folder of CSV parts (default: %(default)s)",
    )


def _add_training_options(options: argparse.ArgumentParser) -> None:
    def add_numeric_option(name: str, default: float, help_text: str) -> None:
        options.add_argument(
            name,
            type=type(default),
            default=default,
            help=f"{help_text} (default: %(default)s)",
        )

    add_numeric_option(
        "--frac-train", DEFAULT_TRAIN_FRACTION, "date quantile to cut at"
    )
    add_numeric_option("--max-trees", Boosting.max_trees, "most trees to grow")
    add_numeric_option(
        "--learning-rate",
        Boosting.learning_rate,
        "share of the residual that a tree corrects",
    )
    add_numeric_option("--max-depth", Boosting.max_depth, "levels per tree")
    add_numeric_option(
        "--tolerance",
        Boosting.tolerance,
        "least fall in held-out error that counts as a gain",
    )
    add_numeric_option(
        "--patience",
        Boosting.patience,
        "trees in a row without a gain that end boosting",
    )
    add_numeric_option(
        "--alpha", ElasticNetPenalty.alpha, "strength of the elastic net's penalty"
    )
    add_numeric_option(
        "--l1-ratio", ElasticNetPenalty.l1_ratio, "share of that penalty that is L1"
    )
    options.add_argument(
        "--past-only", action="store_true", help="use nothing from the predicted month"
    )
    options.add_argument(
        "--exclude",
        nargs="*",
        default=[],
        metavar="COLUMN",
        help="never use as a feature",
    )
    options.add_argument(
        "--report-format",
        choices=REPORT_FORMATS,
        default="parquet",
        help="default: %(default)s",
    )
