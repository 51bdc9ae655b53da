"""The command line: ``python -m natalink <command> --help``."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Sequence
from dataclasses import fields
from pathlib import Path

from pyspark.sql import Observation, SparkSession

from natalink.names import BIRTH_IDENTITY, DISTANCE, WEIGHT, YEAR
from natalink.operators.dedupe import log_dedup_counts
from natalink.operators.metrics import THRESHOLD_METRICS
from natalink.plans import evaluation, incremental, linkage, loading, master
from natalink.plans.ingest import ingest_tree
from natalink.plans.modules import MODULES
from natalink.plans.scoring import RiskModel
from natalink.plans.study import Study, StudySettings
from natalink.queries.catalog import QUERIES
from natalink.runtime.session import build_session
from natalink.sources.folder import SurveyFolder
from natalink.sources.sinks import RESULT_FORMATS, KeyedTable, YearlyTable, write_result
from natalink.sources.survey import Survey, SurveyFileError
from natalink.sources.tables import SurveyTables
from natalink.streaming import endpoints
from natalink.streaming.jobs import JOBS

log = logging.getLogger(__name__)


def ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Store every record of a CSV tree by file and year, and quarantine its broken lines."""
    counts = ingest_tree(SurveyFolder(spark, args.csv, args.years), args.output).counts
    counts.show(counts.count(), truncate=False)


def load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Store the survey's modules as typed tables, by year."""
    survey = _load_survey(spark, args)
    stored = loading.load_survey_years(survey, args.output, args.modules, args.reload)
    sizes = loading.module_sizes(stored, survey.years())
    sizes.orderBy(YEAR, "module_name").show(len(stored) * len(survey.years()))


def link(spark: SparkSession, args: argparse.Namespace) -> None:
    """Store the linked births of the given years."""
    survey = _load_survey(spark, args)
    counts = Observation()
    linked = linkage.link_survey(survey, counts)
    YearlyTable(spark, args.output).replace_years(linked, survey.years())
    log_dedup_counts(log, "linked births", counts)


def build_master(spark: SparkSession, args: argparse.Namespace) -> None:
    """Store the master table of the given years, and show its first rows."""
    survey = _load_survey(spark, args)
    counts = Observation()
    table = YearlyTable(spark, args.output)
    if others := set(table.years()) - set(survey.years()):
        raise ValueError(
            f"{args.output} also holds {', '.join(sorted(others))}; use add-year"
        )
    table.replace_years(master.survey_master(survey, counts), survey.years())
    log_dedup_counts(log, "births of all years", counts)
    first_rows = master.preview(table.read())
    first_rows.select(*BIRTH_IDENTITY, WEIGHT, "departamento", DISTANCE).show(
        truncate=False
    )


def add_year(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge newly published years into a stored master table."""
    survey = _load_survey(spark, args)
    table = YearlyTable(spark, args.output)
    for year in survey.years():
        if args.years or year not in table.years():
            incremental.add_survey_year(table, survey, year)


def study(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run or resume the whole study, and store the best model and the result tables."""
    settings = StudySettings(
        **{f.name: getattr(args, f.name) for f in fields(StudySettings)}
    )
    run = Study(_load_survey(spark, args), args.output, settings)
    run.run().show(truncate=False)
    evaluation.held_out_metrics(run.prepared, run.model).show(vertical=True)
    run.top_features().show(truncate=False)


def score(spark: SparkSession, args: argparse.Namespace) -> None:
    """Score births of a stored master table with a stored model."""
    births = YearlyTable(spark, args.master_table).read(args.years)
    model = RiskModel.load(spark, args.model)
    scores = model.explain(births) if args.explain else model.score(births)
    write_result(scores, args.output, args.result_format)


def upsert_deliveries(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge a Parquet batch of raw delivery records into the table of current ones."""
    current = KeyedTable(spark, f"{args.output}/current")
    keyless = KeyedTable(spark, f"{args.output}/keyless")
    incremental.upsert_deliveries(spark.read.parquet(args.batch), current, keyless)


def stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a streaming job on the files that arrive in the landed tables."""
    trigger = {"processingTime": args.every} if args.every else endpoints.AVAILABLE_NOW
    endpoints.run(JOBS[args.job](spark, args.tables, args.output), trigger)


def query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Store the result of a ready-made query, and show its first rows."""
    run = QUERIES[args.name]
    if "output" in inspect.signature(run).parameters:
        result = run(spark, args.tables, args.output)
        path = f"{args.output}/result"
    else:
        result = run(spark, args.tables)
        path = args.output
    write_result(result, path, args.result_format).show()
    log.info("Stored the result in %s", path)


def _load_survey(spark: SparkSession, args: argparse.Namespace) -> Survey:
    if args.csv:
        return SurveyFolder(spark, args.csv, args.years)
    tables = SurveyTables(spark, args.tables, args.years)
    return tables.only(tables.years())


def _read_labels(path: str) -> dict[str, str]:
    return json.loads(Path(path).read_text(encoding="utf-8"))


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="natalink")
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(run, reads_survey: bool = True) -> argparse.ArgumentParser:
        name = run.__name__.replace("_", "-")
        options = commands.add_parser(name, help=run.__doc__, description=run.__doc__)
        options.set_defaults(run=run)
        options.add_argument("--output", required=True, help="folder to write to")
        if reads_survey:
            source = options.add_mutually_exclusive_group(required=True)
            source.add_argument(
                "--csv", help="root of <year>/<module>/<FILE>_<year>.csv"
            )
            source.add_argument("--tables", help="folder of landed Parquet tables")
            options.add_argument("--years", nargs="+", help="default: every year found")
        return options

    options = command(ingest, reads_survey=False)
    options.add_argument(
        "--csv", required=True, help="root of <year>/<module>/<FILE>_<year>.csv"
    )
    options.add_argument("--years", nargs="+", help="default: every year found")

    options = command(load)
    options.add_argument("--modules", nargs="+", choices=MODULES, default=list(MODULES))
    options.add_argument(
        "--reload", action="store_true", help="replace years already stored"
    )
    command(link)
    command(build_master)
    command(add_year)

    options, defaults = command(study), StudySettings()
    options.add_argument("--seed", type=int, default=defaults.seed)
    options.add_argument("--test-share", type=float, default=defaults.test_share)
    options.add_argument(
        "--threshold-metric", type=str.lower, choices=THRESHOLD_METRICS, default="f1"
    )
    options.add_argument(
        "--resample", action="store_true", help="rebalance each fit's rows"
    )
    options.add_argument(
        "--fit-on-train",
        action="store_true",
        help="take fills and codes from train rows alone",
    )
    options.add_argument(
        "--exclude", nargs="+", default=(), help="features that no model may see"
    )
    options.add_argument(
        "--labels",
        type=_read_labels,
        default={},
        help="local JSON file of {feature: display name}",
    )
    options.add_argument("--result-format", choices=RESULT_FORMATS, default="parquet")

    options = command(score, reads_survey=False)
    options.add_argument("--model", required=True, help="the model folder of a study")
    options.add_argument(
        "--master-table", required=True, help="the output of build-master"
    )
    options.add_argument("--years", nargs="+", help="default: every stored year")
    options.add_argument(
        "--explain", action="store_true", help="add each feature's contribution"
    )
    options.add_argument("--result-format", choices=RESULT_FORMATS, default="parquet")

    options = command(upsert_deliveries, reads_survey=False)
    options.add_argument("--batch", required=True, help="Parquet file or folder")

    options = command(stream, reads_survey=False)
    options.add_argument("job", choices=JOBS)
    options.add_argument(
        "--tables", required=True, help="folder of landed Parquet tables"
    )
    options.add_argument(
        "--every", help='such as "1 minute"; default: catch up, then stop'
    )

    options = command(query, reads_survey=False)
    options.add_argument(
        "name", choices=QUERIES, metavar="name", help="one of: %(choices)s"
    )
    options.add_argument(
        "--tables", required=True, help="folder of landed Parquet tables"
    )
    options.add_argument("--result-format", choices=RESULT_FORMATS, default="parquet")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    parser = _parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("natalink").setLevel(logging.INFO)
    try:
        args.run(SparkSession.getActiveSession() or build_session(), args)
    except (SurveyFileError, FileExistsError, FileNotFoundError) as error:
        parser.exit(1, f"natalink: {error}\n")


if __name__ == "__main__":
    main()
