"""Command-line interface for running built-in jobs and linking user-supplied files."""

from __future__ import annotations

import argparse
import dataclasses
import importlib
import inspect
import json
import logging
import pkgutil
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from samefolk import api, plans
from samefolk.config import STRATEGIES, MatchingConfig
from samefolk.functions.keys import KEY_MODES
from samefolk.kept_index import make_probe
from samefolk.operators.retrieval import REACHES
from samefolk.runtime.scratch import scratch_scope
from samefolk.sources import files
from samefolk.sources.probes import Probe
from samefolk.sources.rejects import read_checked
from samefolk.sources.store import MissingTable, Store
from samefolk.sources.withdrawals import Erasure, UnfinishedErasure, leftovers

log = logging.getLogger(__name__)


def get_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return built-in jobs by name: public ``plans`` functions taking ``spark, data_dir`` first."""
    jobs = {}
    for module_info in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}."):
        for name, job in inspect.getmembers(
            importlib.import_module(module_info.name), inspect.isfunction
        ):
            signature = inspect.signature(job)
            has_job_signature = list(signature.parameters)[:2] == ["spark", "data_dir"]
            if (
                has_job_signature
                and job.__module__ == module_info.name
                and not name.startswith("_")
            ):
                jobs[name] = job
    return jobs


def _assignment(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return name, value


def _parse_job_args(job: Callable[..., DataFrame], raw_args: dict[str, str]) -> dict:
    """Parse strings into job keyword arguments, collecting ``MatchingConfig`` fields in ``config``."""
    types = {
        name: p.annotation
        for name, p in list(inspect.signature(job).parameters.items())[2:]
    }
    config_types = (
        {f.name: f.type for f in dataclasses.fields(MatchingConfig)}
        if types.pop("config", None)
        else {}
    )
    types |= config_types
    if unknown := sorted(set(raw_args) - set(types)):
        raise ValueError(
            f"{job.__name__} has no setting {unknown[0]}; it has: {', '.join(types) or 'none'}"
        )
    job_kwargs = {
        name: text if types[name].startswith("str") else json.loads(text)
        for name, text in raw_args.items()
    }
    if config_kwargs := {
        name: job_kwargs.pop(name) for name in config_types if name in job_kwargs
    }:
        job_kwargs["config"] = MatchingConfig(**config_kwargs)
    return job_kwargs


def _show_or_write(df: DataFrame, path: str | None) -> None:
    if path is None:
        df.show(truncate=60)
    else:
        df.write.parquet(path)


def _salt(args: argparse.Namespace) -> str | None:
    return args.salt_file and Path(args.salt_file).read_text(encoding="utf-8").strip()


def _run(spark: SparkSession, args: argparse.Namespace) -> None:
    job = get_jobs().get(args.job)
    if job is None:
        raise ValueError(f"there is no job {args.job}; see the command 'list'")
    raw_args = dict(args.set) | ({"output_dir": args.output} if args.output else {})
    _show_or_write(job(spark, args.data, **_parse_job_args(job, raw_args)), args.result)


def _index(spark: SparkSession, args: argparse.Namespace) -> None:
    parties = {
        int(party): files.read_dataset(spark, path, args.infer_types)
        for party, path in args.party
    }
    if len(parties) < len(args.party):
        raise ValueError("a party is named twice; put its files in one folder")
    if args.salt_file is None:
        index = api.build_index(
            parties,
            args.columns,
            args.width,
            args.key_mode,
            args.id_column,
            args.infer_types,
        )
    elif args.id_column is None:
        raise ValueError(
            "a hashed index needs --id-column, as it keeps no records to look ids up in"
        )
    else:
        index = api.build_hashed_index(
            parties, args.columns, _salt(args), args.id_column, args.width
        )
    index.save(args.output)


def _request(spark: SparkSession, args: argparse.Namespace) -> None:
    index = api.BlockIndex.load(spark, args.index)
    _show_or_write(
        api.request_matches(index, args.left, args.right, args.reach, not args.no_ids),
        args.result,
    )


def _add_party(spark: SparkSession, args: argparse.Namespace) -> None:
    party, path = args.party
    df = files.read_dataset(spark, path)
    api.BlockIndex.load(spark, args.index).add_party(
        int(party), df, args.id_column, _salt(args)
    )


def _remove_party(spark: SparkSession, args: argparse.Namespace) -> None:
    api.BlockIndex.load(spark, args.index).remove_party(args.party).check()


def _update_party(spark: SparkSession, args: argparse.Namespace) -> None:
    change_dfs = [
        path and files.read_dataset(spark, path)
        for path in (args.changed, args.deleted)
    ]
    index = api.BlockIndex.load(spark, args.index)
    _show_or_write(
        index.update_party(args.party, args.id_column, *change_dfs, _salt(args)),
        args.result,
    )


def _erase_records(spark: SparkSession, args: argparse.Namespace) -> None:
    ids_df = files.read_dataset(spark, args.path)
    api.BlockIndex.load(spark, args.index).erase_records(
        args.party, args.id_column, ids_df
    ).check()


def _hash(spark: SparkSession, args: argparse.Namespace) -> None:
    df = files.read_dataset(spark, args.path)
    make_probe(df, args.columns, _salt(args), args.id_column, args.width).save(
        args.output
    )


def _probe(spark: SparkSession, args: argparse.Namespace) -> None:
    probe = Probe.load(spark, args.hashes)
    _show_or_write(api.BlockIndex.load(spark, args.index).probe(probe), args.result)


def _check(spark: SparkSession, args: argparse.Namespace) -> None:
    validation_result = read_checked(spark, args.path, args.columns, args.multi_line)
    validation_result.save(Store(spark, args.output)).report.show(truncate=False)


def _leftovers(spark: SparkSession, args: argparse.Namespace) -> None:
    Erasure(leftovers(Store(spark, args.folder))).check()


def _resolve(spark: SparkSession, args: argparse.Namespace) -> None:
    config = MatchingConfig(
        args.threshold, args.min_columns, not args.no_phonetic, strategy=args.strategy
    )
    api.resolve_files(
        spark, args.left, args.right, args.output, config, args.strict
    ).metrics.show()


def _show(spark: SparkSession, args: argparse.Namespace) -> None:
    _show_or_write(Store(spark, args.folder).read(args.table), args.result)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="samefolk", description="Multi-party record linkage on Spark."
    )
    key_value_opts = {"type": _assignment, "action": "append", "default": []}
    parser.add_argument(
        "--conf", metavar="KEY=VALUE", help="a Spark setting", **key_value_opts
    )
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="list the ready-made jobs")

    run = commands.add_parser("run", help="run a ready-made job on a folder of tables")
    run.add_argument("job")
    run.add_argument("--data", required=True, help="the folder of input tables")
    run.add_argument("--output", help="where the job keeps its saved tables")
    run.add_argument(
        "--set", metavar="NAME=VALUE", help="a setting of the job", **key_value_opts
    )

    index = commands.add_parser("index", help="index the parties' files")
    index.add_argument("--party", metavar="ID=PATH", required=True, **key_value_opts)
    index.add_argument("--columns", nargs="+", required=True, help="the match columns")
    index.add_argument(
        "--width", type=int, default=3, help="how many of them must be equal"
    )
    index.add_argument("--key-mode", choices=KEY_MODES, default="strict")
    index.add_argument("--id-column", help="the parties' own record id")
    index.add_argument(
        "--infer-types", action="store_true", help="treat 00123 and 123 as equal"
    )
    index.add_argument(
        "--salt-file", help="keep only key hashes, salted with this file's text"
    )
    index.add_argument("--output", required=True)

    request = commands.add_parser(
        "request", help="get the records that link a party to others"
    )
    request.add_argument("--left", type=int, required=True)
    request.add_argument("--right", type=int, nargs="+", required=True)
    request.add_argument("--reach", choices=REACHES, default="requested")
    request.add_argument(
        "--no-ids", action="store_true", help="withhold parties and ids"
    )

    add = commands.add_parser(
        "add-party", help="add a party to an index, or replace its records"
    )
    add.add_argument("--party", metavar="ID=PATH", type=_assignment, required=True)
    add.add_argument("--id-column", help="the party's own record id")
    add.add_argument("--salt-file", help="the salt of a hashed index")

    remove = commands.add_parser(
        "remove-party", help="erase a party from an index for good"
    )

    update = commands.add_parser(
        "update-party", help="add, correct and delete single records"
    )
    update.add_argument("--changed", help="a file of whole new or corrected records")
    update.add_argument("--deleted", help="a file with the ids of deleted records")
    update.add_argument("--salt-file", help="the salt of a hashed index")

    erase = commands.add_parser(
        "erase-records", help="erase single records from an index for good"
    )
    erase.add_argument("path", help="a file with their ids")

    for command in (remove, update, erase):
        command.add_argument("--party", type=int, required=True)
    for command in (update, erase):
        command.add_argument(
            "--id-column", required=True, help="the party's own record id"
        )

    hash_cmd = commands.add_parser(
        "hash", help="reduce a file to ids and hashes, for 'probe'"
    )
    hash_cmd.add_argument("path")
    hash_cmd.add_argument(
        "--columns", nargs="+", required=True, help="the index's match columns"
    )
    hash_cmd.add_argument("--width", type=int, default=3, help="the index's width")
    for option in ("--id-column", "--salt-file", "--output"):
        hash_cmd.add_argument(option, required=True)

    probe = commands.add_parser(
        "probe", help="find hashed records in an index without joining it"
    )
    probe.add_argument(
        "--hashes", required=True, help="the output of the command 'hash'"
    )

    for command in (request, add, remove, update, erase, probe):
        command.add_argument(
            "--index", required=True, help="the output of the command 'index'"
        )

    check = commands.add_parser(
        "check", help="part text files into records and rejected lines"
    )
    check.add_argument("path")
    check.add_argument(
        "--columns", nargs="+", help="leave out for headerless six-column CSV"
    )
    check.add_argument(
        "--multi-line", action="store_true", help="CSV values may hold line breaks"
    )
    check.add_argument("--output", required=True)

    leftovers_cmd = commands.add_parser(
        "leftovers", help="list a folder's replaced files; fails if any"
    )
    leftovers_cmd.add_argument("folder")

    resolve = commands.add_parser(
        "resolve", help="match headerless six-column CSV datasets"
    )
    resolve.add_argument("--left", required=True)
    resolve.add_argument("--right", nargs="+", required=True)
    resolve.add_argument("--threshold", type=float, default=MatchingConfig.threshold)
    resolve.add_argument("--min-columns", type=int, default=MatchingConfig.min_columns)
    resolve.add_argument("--no-phonetic", action="store_true")
    resolve.add_argument(
        "--strict", action="store_true", help="set broken lines aside as rejects"
    )
    resolve.add_argument(
        "--strategy", choices=STRATEGIES, default=MatchingConfig.strategy
    )
    resolve.add_argument("--output", required=True)

    show = commands.add_parser("show", help="read a table that a job saved")
    show.add_argument("folder")
    show.add_argument("table")

    for command in (run, request, update, probe, show):
        command.add_argument(
            "--result", help="write the rows to this new Parquet folder, not the screen"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, job in get_jobs().items():
            print(f"{name:32}{inspect.getdoc(job).splitlines()[0]}")
        return

    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    spark_conf = {"spark.ui.enabled": "false", **dict(args.conf)}
    spark = (
        SparkSession.builder.appName("samefolk").config(map=spark_conf).getOrCreate()
    )
    handlers = {
        "run": _run,
        "index": _index,
        "request": _request,
        "add-party": _add_party,
        "remove-party": _remove_party,
        "update-party": _update_party,
        "erase-records": _erase_records,
        "hash": _hash,
        "probe": _probe,
        "check": _check,
        "leftovers": _leftovers,
        "resolve": _resolve,
        "show": _show,
    }
    try:
        with scratch_scope(spark):
            handlers[args.command](spark, args)
        if vars(args).get("output") and (
            stale_paths := leftovers(Store(spark, args.output))
        ):
            log.warning(
                "%d replaced folders remain; the command 'leftovers' lists them",
                len(stale_paths),
            )
    except UnfinishedErasure as error:
        print(*error.paths, sep="\n")
        parser.exit(3, f"samefolk: {error}\n")
    except (ValueError, MissingTable, AnalysisException) as error:
        parser.exit(2, f"samefolk: {str(error).splitlines()[0]}\n")
