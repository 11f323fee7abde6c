from loom.__main__ import main


def test_word_count_command_writes_sorted_text(spark, sf001, scratch, capsys):
    main(["word-count", "--base-dir", sf001, "--output", f"{scratch}/wc", "--case-insensitive",
          "--skip-list", "stopwords"], spark=spark)
    out = capsys.readouterr().out
    assert out.startswith("input_words=")
    lines = [r.value for r in spark.read.text(f"{scratch}/wc").collect()]
    words = [line.split("\t")[0] for line in lines]
    assert words == sorted(words, key=lambda w: w.encode())
    assert sum(int(line.split("\t")[1]) for line in lines) == int(out.strip().split("=")[1])
