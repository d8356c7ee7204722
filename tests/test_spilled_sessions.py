import os
import subprocess
import sys

SCRIPT = """
import random
from collections import Counter
from shoplens.plans.conversion import with_next_page
from shoplens.session import build_session
spark = build_session("local[2]", shuffle_partitions=2)
rng, rows = random.Random(4), []
for i in range(3000):
    row = ("s", f"2026-05-04 {i // 60 % 24:02}:{i % 60:02}:00", rng.randrange(6))
    rows += [row] * rng.choice((1, 1, 2, 3))
order = sorted(rows, key=lambda r: (r[1], r[2]))
want = Counter((a[2], b[2]) for a, b in zip(order, order[1:]))
rng.shuffle(rows)
df = spark.createDataFrame(rows, "session_id string, action_time string, page_id long")
got = Counter((r.page_id, r.next_page_id) for r in with_next_page(df).where("next_page_id is not null").collect())
assert got == want, (got - want, want - got)
print("equal")
"""


def test_jumps_between_repeated_actions_when_sorts_spill():
    env = os.environ | {"PYSPARK_SUBMIT_ARGS": "--conf spark.shuffle.spill.numElementsForceSpillThreshold=101 pyspark-shell",
                        "PYTHONPATH": os.pathsep.join([os.path.dirname(os.path.dirname(__file__)), os.environ.get("PYTHONPATH", "")])}
    run = subprocess.run([sys.executable, "-c", SCRIPT], env=env, capture_output=True, text=True, timeout=300)
    assert run.stdout.strip().endswith("equal"), run.stderr[-2000:]
