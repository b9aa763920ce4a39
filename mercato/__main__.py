"""Command line: run one job over a folder of raw tables.

    python -m mercato JOB ROOT [--out DIR] [--show N] [--save PATH]
                               [--month-from YYYY-MM] [--month-to YYYY-MM]
                               [--statuses a,b] [--states a,b] [--categories a,b]
                               [--payment-types a,b] [--scores 1,2]

``JOB`` is any function of ``mercato.jobs`` (``monthly_sales``, ``build_model``,
``stream_fact_orders``, ...). Jobs that write put their tables under ``--out``
(the session setting ``mercato.output.dir``). The result is shown (``--show``
rows) or, with ``--save PATH``, written as Parquet. The filter options apply to
the dashboard-scope jobs (``scoped_*``, ``delivery_review_points``); an empty
``--statuses ""`` selects no order, as in the dashboard. ``--payment-types`` and
``--scores`` are the slicers of ``sliced_measures``.
"""

from __future__ import annotations

import argparse
import inspect

from mercato import jobs
from mercato.plans import measures, scope
from mercato.plans.model import Model
from mercato.session import OUTPUT_DIR_KEY, build_session

SCOPED_JOBS = tuple(scope.SCOPED_BODIES)


def _items(text: str | None) -> tuple[str, ...] | None:
    if text is None:
        return None
    return tuple(v for v in (x.strip() for x in text.split(",")) if v)


def available_jobs() -> list[str]:
    return sorted(
        name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_")
    )


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="mercato", description="Run one marketplace analytics job.")
    parser.add_argument("job", choices=available_jobs())
    parser.add_argument("root", help="folder holding the raw tables")
    parser.add_argument("--out", help="root folder for tables that jobs write")
    parser.add_argument("--show", type=int, default=20, help="rows of the result to show")
    parser.add_argument("--save", help="write the result as Parquet to this path instead of showing it")
    parser.add_argument("--month-from", help="first purchase month of a dashboard scope (YYYY-MM)")
    parser.add_argument("--month-to", help="last purchase month of a dashboard scope (YYYY-MM)")
    parser.add_argument("--statuses", help="order statuses of a dashboard scope, comma separated")
    parser.add_argument("--states", help="customer states of a dashboard scope, comma separated")
    parser.add_argument("--categories", help="display categories of a dashboard scope, comma separated")
    parser.add_argument("--payment-types", help="payment types for sliced_measures, comma separated")
    parser.add_argument("--scores", help="review scores for sliced_measures, comma separated")
    args = parser.parse_args(argv)
    slicers = (args.payment_types, args.scores)
    if any(v is not None for v in slicers) and args.job != "sliced_measures":
        parser.error("--payment-types and --scores apply only to sliced_measures")
    filters = (args.month_from, args.month_to, args.statuses, args.states, args.categories)
    if any(f is not None for f in filters) and args.job not in SCOPED_JOBS:
        parser.error(f"scope filters apply only to {', '.join(SCOPED_JOBS)}")

    spark = build_session(f"mercato-{args.job}")
    if args.out:
        spark.conf.set(OUTPUT_DIR_KEY, args.out)
    if args.job in SCOPED_JOBS and any(f is not None for f in filters):
        chosen = scope.Scope(
            month_from=args.month_from,
            month_to=args.month_to,
            statuses=_items(args.statuses),
            states=_items(args.states) or (),
            categories=_items(args.categories) or (),
        )
        result = getattr(scope, args.job)(scope.ScopedModel(Model.from_root(spark, args.root), chosen))
    elif args.job == "sliced_measures" and any(v is not None for v in slicers):
        result = measures.sliced_measures(
            Model.from_root(spark, args.root),
            payment_types=_items(args.payment_types) or (),
            scores=tuple(int(v) for v in (_items(args.scores) or ())),
        )
    else:
        result = getattr(jobs, args.job)(spark, args.root)
    if args.save:
        result.write.mode("overwrite").parquet(args.save)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
