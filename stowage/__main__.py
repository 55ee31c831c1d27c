"""Command line: run one stowage job over a snapshot folder and write its output.

    python -m stowage <job> <tables_dir> <out_dir> [--format tsv|parquet]
    python -m stowage --list

Writers with their own layout (cleanup outputs, cost report, manifests) are
available as ``cleanup``, ``costs``, ``costs-full``, ``report``, ``configured-report``, ``workspace-snapshot``, ``agenda``,
``archive-manifests``, ``copy-reconciliation``, ``move-status``,
``move-impact`` (whom to tell before a move), ``cohorts``, ``audit`` (with --after and --approved),
``referenced-restores``, ``data-model``, ``class-moves``, ``folder-sizes``, ``raw-cleanup``
(over a folder of raw platform answers), ``listings`` and ``exports``.  Each takes those of the
options --config, --namespace, --tag, --destination, --keep and --submissions-only that it
knows; every other name is a table job from ``stowage.plans`` written as one table.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import DataFrame

from stowage.plans import cleanup, costs, forecasts, inventory, references, storage, transfers
from stowage.session import build_session
from stowage.sources import writers

WRITERS = {
    "cleanup": cleanup.run_cleanup,
    "costs": lambda spark, tables, out: costs.write_cost_report(spark, tables, out),
    "costs-full": lambda spark, tables, out: costs.write_cost_report(spark, tables, out, True),
    "report": storage.write_storage_report,
    "configured-report": storage.write_configured_report,
    "workspace-snapshot": storage.write_workspace_snapshot,
    "agenda": storage.write_archive_agenda,
    "archive-manifests": transfers.write_archive_manifests,
    "copy-reconciliation": transfers.write_copy_reconciliation,
    "move-status": transfers.write_move_status,
    "move-impact": transfers.write_move_impact,
    "cohorts": transfers.write_cohort_readiness,
    "audit": cleanup.audit_cleanup,
    "referenced-restores": transfers.write_referenced_restores,
    "data-model": transfers.write_data_model,
    "class-moves": costs.write_storage_class_moves,
    "folder-sizes": inventory.write_folder_sizes,
    "raw-cleanup": cleanup.clean_from_snapshots,
    "listings": inventory.write_bucket_listings,
    "exports": references.write_entity_exports,
}

OPTIONS = ("config", "namespaces", "tags", "destination", "keep", "submissions_only", "after", "approved")


def table_jobs() -> dict:
    jobs = {}
    for module in (cleanup, costs, forecasts, inventory, references, storage, transfers):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            sig = inspect.signature(fn)
            if fn.__module__ == module.__name__ and not name.startswith("_") \
                    and list(sig.parameters) == ["spark", "tables_dir"] \
                    and sig.return_annotation in ("DataFrame", DataFrame):
                jobs[name] = fn
    return jobs


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="stowage", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("out_dir", nargs="?")
    parser.add_argument("--format", default="tsv", choices=["tsv", "parquet"])
    parser.add_argument("--namespace", action="append", dest="namespaces", help="may be repeated")
    parser.add_argument("--tag", action="append", dest="tags", help="may be repeated for a report")
    parser.add_argument("--config", help="JSON file with lists of namespaces and tags")
    parser.add_argument("--destination", help="archive bucket")
    parser.add_argument("--keep", action="append", help="file type never nominated; may be repeated")
    parser.add_argument("--submissions-only", action="store_const", const=True,
                        help="nominate only files that a submission wrote")
    parser.add_argument("--after", help="snapshot folder from after a cleanup, for audit")
    parser.add_argument("--approved", help="removal lists that were carried out, for audit")
    parser.add_argument("--list", action="store_true", help="list the job names")
    args = parser.parse_args(argv)
    jobs = table_jobs()
    if args.list or not args.job:
        print("\n".join(sorted([*WRITERS, *jobs])))
        return
    if not (args.tables_dir and args.out_dir):
        parser.error("tables_dir and out_dir are required")
    given = {k: v for k, v in vars(args).items() if v is not None and k in OPTIONS}
    known = inspect.signature(WRITERS[args.job]).parameters if args.job in WRITERS else {}
    if "tag" in known and "tags" in given:
        if len(given["tags"]) > 1:
            parser.error(f"{args.job} takes one --tag")
        given["tag"] = given.pop("tags")[0]
    if unknown := sorted(set(given) - set(known)):
        parser.error(f"{args.job} doesn't take {', '.join(unknown)}")
    spark = build_session()
    if args.job in WRITERS:
        WRITERS[args.job](spark, args.tables_dir, args.out_dir, **given)
    elif args.job in jobs:
        writers.write_table(jobs[args.job](spark, args.tables_dir), args.out_dir, fmt=args.format)
    else:
        parser.error(f"unknown job {args.job!r}; see --list")


if __name__ == "__main__":
    main()
