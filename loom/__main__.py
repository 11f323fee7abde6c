"""Command-line runner: ``python -m loom <job> --base-dir DIR [options]``.

Jobs read text files, or the Parquet tables in ``--base-dir``, and write their
outputs where the options say.  ``python -m loom query MODULE:FUNCTION --base-dir DIR``
runs any function of ``(spark, base_dir)`` and shows its result.
"""

from __future__ import annotations

import argparse
import importlib

from loom.session import build_session


def main(argv: list[str] | None = None, spark=None) -> None:
    """Run one job; a session passed in is used and left running."""
    parser = argparse.ArgumentParser(prog="loom")
    parser.add_argument("--master", default="local[*]")
    sub = parser.add_subparsers(dest="job", required=True)

    wc = sub.add_parser("word-count", help="token frequencies as word<TAB>count text")
    source = wc.add_mutually_exclusive_group(required=True)
    source.add_argument("--input", help="folder of text files")
    source.add_argument("--base-dir", help="folder of tables")
    wc.add_argument("--output", required=True, help="must not exist")
    wc.add_argument("--case-insensitive", action="store_true")
    skip = wc.add_mutually_exclusive_group()
    skip.add_argument("--skip-file", help="text file with a pattern per line")
    skip.add_argument("--skip-list", help="name of a skip-pattern list of the tables")

    for name, helptext in (("product-sales", "reduce-side join report"),
                           ("product-sales-subcategory", "map-side join report")):
        p = sub.add_parser(name, help=helptext)
        p.add_argument("--base-dir", help="folder of tables, unless text files are given")
        p.add_argument("--sales", help="folder of tab-separated sales files")
        p.add_argument("--products", help="folder of tab-separated product files")
        if name == "product-sales-subcategory":
            p.add_argument("--subcategories", help="tab-separated lookup file")
        p.add_argument("--output", required=True, help="replaced when it exists")

    q = sub.add_parser("query", help="run MODULE:FUNCTION(spark, base_dir) and show rows")
    q.add_argument("target")
    q.add_argument("--base-dir", required=True)
    q.add_argument("--rows", type=int, default=20)

    args = parser.parse_args(argv)
    if args.job == "word-count" and args.skip_list and not args.base_dir:
        parser.error("--skip-list needs --base-dir")
    files = []
    if args.job.startswith("product-sales"):
        files = [args.sales, args.products] + ([args.subcategories] if "subcategories" in args else [])
        if any(files) == bool(args.base_dir) or any(files) and not all(files):
            parser.error("give either --base-dir or all of the text inputs")
    own_session = spark is None
    spark = spark or build_session(args.master)
    if args.job == "word-count":
        from loom.plans import wordcount
        from loom.sources import delimited, tables
        patterns = None
        if args.skip_list:
            patterns = wordcount.load_skip_list(tables.skip_patterns(spark, args.base_dir), args.skip_list)
        elif args.skip_file:
            patterns = wordcount.read_skip_file(spark, args.skip_file)
        lines = delimited.read_text_lines(spark, args.input, "text") if args.input \
            else tables.corpus_lines(spark, args.base_dir)
        run = wordcount.run_word_count(lines.select("line"), args.output,
                                       case_sensitive=not args.case_insensitive, patterns=patterns)
        print(f"input_words={run.input_words}")
    elif any(files):
        from loom.plans import landing
        landing.product_sales_text_files(spark, *files[:2], args.output, *files[2:])
    elif args.job == "product-sales":
        from loom.plans import sales
        sales.product_sales(spark, args.base_dir, output_dir=args.output)
    elif args.job == "product-sales-subcategory":
        from loom.plans import sales
        sales.product_sales_subcategory(spark, args.base_dir, output_dir=args.output)
    else:
        module, func = args.target.split(":")
        getattr(importlib.import_module(module), func)(spark, args.base_dir).show(args.rows, truncate=False)
    if own_session:
        spark.stop()


if __name__ == "__main__":
    main()
