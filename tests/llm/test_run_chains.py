import random
from itertools import pairwise

import pyarrow as pa

from micspark.llm import run_chains


def test_links_each_run_to_predecessor_across_range_partitions(spark, monkeypatch):
    monkeypatch.setattr(run_chains, "_RUNS_PER_RANGE", 50)
    rng = random.Random(0)
    runs = [
        (rng.choice([7, rng.randint(-300, 300)]), n // 3 - 20, n % 3, 1, 0)
        for n in range(1000)
    ]
    rng.shuffle(runs)
    table = pa.table(list(zip(*runs)), schema=run_chains.RUNS_SCHEMA)
    bundles_df = spark.createDataFrame(
        pa.Table.from_batches(map(run_chains.bundle, table.to_batches(10)))
    )
    actual = run_chains.links(run_chains.chain_runs(bundles_df)).collect()

    expected = [
        (*run, *prev_run[1:])
        for prev_run, run in pairwise(sorted(runs))
        if prev_run[0] == run[0]
    ]
    assert sorted(link[:-1] for link in actual) == expected
    assert sum(link.opens for link in actual if link.signature == 7) > 5
