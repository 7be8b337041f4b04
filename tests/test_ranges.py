import random

from skuforge.operators.ranges import numbered, previous, running_max, running_sums


def test_numbers_follow_the_whole_order(spark):
    values = random.Random(1).sample(range(100000), 3000)
    rows = spark.createDataFrame([(v,) for v in values], "v int").repartition(7)
    assert sorted((r.rank, r.v) for r in numbered(rows, ["v"]).collect()) == list(enumerate(sorted(values), 1))
    assert numbered(rows.limit(0), ["v"]).count() == 0


def test_sums_and_last_values_cross_ranges(spark):
    rng = random.Random(2)
    # One key holds most rows, and ranges of 50 orders split it over many tasks.
    rows = [(rng.choice("aaaaaaab"), seq, rng.randrange(5)) for seq in rng.sample(range(5000), 1500)]
    df = spark.createDataFrame(rows, "k string, seq bigint, v bigint")
    expected, sums, last = {}, {}, {}
    for k, seq, v in sorted(rows, key=lambda r: r[1]):
        sums[k] = sums.get(k, 0) + v
        expected[k, seq] = (sums[k], last.get(k))
        last[k] = v
    summed = {(r.k, r.seq): r.total for r in running_sums(df, "k", {"total": df.v}, size=50).collect()}
    before = {(r.k, r.seq): r.before for r in previous(df, "k", "v", "before", size=50).collect()}
    greatest = {(r.k, r.seq): r.most for r in running_max(df, "k", {"most": df.v}, size=50).collect()}
    assert greatest == {(k, seq): max(v for j, s, v in rows if j == k and s <= seq) for k, seq, _ in rows}
    assert {key: (summed[key], before[key]) for key in expected} == expected and len(summed) == len(before) == len(rows)
