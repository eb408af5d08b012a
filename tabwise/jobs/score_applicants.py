"""Fit a model of default and save it, or score new applicants with a saved one.

    python -m tabwise.jobs.score_applicants fit --input /data/tables --model /data/models/default --output /data/out/quality
    python -m tabwise.jobs.score_applicants score --input /data/tables --model /data/models/default --output /data/out/scores
"""

from __future__ import annotations

import argparse

from pyspark.ml import PipelineModel

from tabwise.plans.credit_outlook import fit_default_risk, score_new_applicants
from tabwise.session import build_session
from tabwise.sources.tables import read_table


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("step", choices=("fit", "score"))
    parser.add_argument("--input", required=True, help="folder holding <table>.parquet inputs")
    parser.add_argument("--model", required=True, help="where the fitted model is kept")
    parser.add_argument("--output", required=True, help="where to write the model's quality, or the scores")
    parser.add_argument("--master", default=None)
    args = parser.parse_args(argv)
    spark = build_session("tabwise-score-applicants", master=args.master)
    tables = read_table(spark, args.input, "loan_applicants"), read_table(spark, args.input, "credit_history")
    if args.step == "fit":
        model, result = fit_default_risk(*tables)
        model.write().overwrite().save(args.model)
    else:
        result = score_new_applicants(PipelineModel.load(args.model), *tables)
    result.write.mode("overwrite").parquet(args.output)


if __name__ == "__main__":
    main()
