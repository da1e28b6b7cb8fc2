import random
from pathlib import Path
from linkrank.sources.tables import SCHEMAS, read_table
from linkrank.streaming import pages, targets
from linkrank.streaming.files import SinkSpec, read_stream


def _land(df, folder, pieces, seed):
    """Write the rows as ``pieces`` files, in shuffled arrival order."""
    rows = df.collect()
    random.Random(seed).shuffle(rows)
    size = max(1, len(rows) // pieces + 1)
    paths = []
    for i in range(0, len(rows), size):
        p = f"{folder}/part-{i:06d}"
        df.sparkSession.createDataFrame(rows[i : i + size], df.schema).coalesce(1).write.parquet(p)
        paths.append(p)
    return paths


def _stream_all(spark, start, landing, schema, base, files_per_trigger):
    spec = SinkSpec(f"{base}/out", f"{base}/ck")
    source = read_stream(spark, f"{landing}/*", schema, max_files_per_trigger=files_per_trigger, base_path=landing)
    start(source, spec).awaitTermination()
    return spec.path


def _expected_counts(lines):
    expected = {}
    for r in lines:
        f = r.line.split("\t")
        if len(f) > 1 and f[1] != "":
            count, srcs = expected.get(f[1], (0, set()))
            expected[f[1]] = (count + 1, srcs | {f[0]})
    return {k: (n, len(srcs)) for k, (n, srcs) in expected.items()}


def _counts(spark, path):
    return {r.target: (r.lines, r.sources) for r in targets.target_counts(spark, path).collect()}


def test_target_counts_go_on_after_a_restart(spark, data_root, out_dir):
    lines = read_table(spark, f"{data_root}/odd", "link_lines")
    rows = lines.collect()
    half = len(rows) // 2
    landing, base = f"{out_dir}/landing", f"{out_dir}/counts"
    _land(spark.createDataFrame(rows[:half], lines.schema), f"{landing}/a", 2, 3)
    spec = SinkSpec(f"{base}/out", f"{base}/ck")

    def count():
        source = read_stream(spark, f"{landing}/*/*", SCHEMAS["link_lines"], 1, landing)
        targets.start_target_counts(source, spec).awaitTermination()
        return _counts(spark, spec.path)

    assert count() == _expected_counts(rows[:half])
    # the query stopped; lines known from before and new ones arrive; it goes on
    _land(spark.createDataFrame(rows[half - 20 :], lines.schema), f"{landing}/b", 2, 4)
    assert count() == _expected_counts(rows[:half] + rows[half - 20 :])
    assert count() == _expected_counts(rows[:half] + rows[half - 20 :])


def test_a_batch_done_again_counts_once(spark, data_root, out_dir):
    lines = read_table(spark, f"{data_root}/odd", "link_lines")
    landing, spec = f"{out_dir}/landing", SinkSpec(f"{out_dir}/out", f"{out_dir}/ck")
    _land(lines, landing, 2, 5)

    def run():
        source = read_stream(spark, f"{landing}/*", SCHEMAS["link_lines"], 1, landing)
        targets.start_target_counts(source, spec).awaitTermination()

    run()
    # as if the query had stopped after writing the last batch, before noting it as done
    last = max(int(p.name) for p in Path(f"{spec.checkpoint}/commits").iterdir() if p.name.isdigit())
    for name in (f"{last}", f".{last}.crc"):
        Path(f"{spec.checkpoint}/commits/{name}").unlink(missing_ok=True)
    run()
    assert len(list(Path(f"{spec.path}/batch={last}").iterdir())) == 2
    assert _counts(spark, spec.path) == _expected_counts(lines.collect())
