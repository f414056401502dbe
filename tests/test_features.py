"""Score features on hand-worked levels, exact half-up rounding, and the
replay merge.  The tables are small and made up for the tests."""

from __future__ import annotations

import pytest

from levelscope.functions.columns import round_half_up_ratio
from levelscope.plans.features import enemy_scores, item_score, merge_replays

# level id -> (enemy scores, boss scores, trap scores, power-up scores)
WORKED = {
    1000: ([80, 78, 64, 79, 0], [27], [8], [1, 2]),
    1001: ([69, 64, 80, 50, 81, 88, 79, 68], [], [35], []),
    1011: ([], [], [], []),
    1100: ([0, 0, 16, 0, 43, 0, 0], [25, 23, 17, 16, 7], [2, 35], [2]),
    1118: ([0, 0, 16, 0, 43, 0, 0], [], [2, 35], [2]),
    1123: ([52, 25, 17, 5, 42, 29, 39, 29], [], [34, 22, 10, 21], []),
}
EXPECTED = {  # enemy_rank, trap_rank, power_rank
    1000: (52.0, 8.0, 2.0), 1001: (72.0, 35.0, 20.0), 1011: (100.0, 50.0, 20.0),
    1100: (8.4, 19.0, 2.0), 1118: (8.0, 19.0, 2.0), 1123: (30.0, 22.0, 20.0),
}


@pytest.fixture(scope="module")
def tables(spark):
    enemies, links, bosses, traps, tlinks, powers, plinks = [], [], [], [], [], [], []
    for level, (es, bs, ts, ps) in WORKED.items():
        for s in es:
            eid = 300000 + len(enemies)
            enemies.append((eid, s))
            links.append((len(links), eid, level))
        for b in bs:
            bosses.append((len(bosses), level, b))
        for t in ts:
            tid = 400000 + len(traps)
            traps.append((tid, t))
            tlinks.append((len(tlinks), tid, level))
        for p in ps:
            pid = 500000 + len(powers)
            powers.append((pid, p))
            plinks.append((len(plinks), pid, level))
    links.append((999, 399999, 1011))    # a link to an enemy that does not exist
    bosses.append((998, 1011, None))      # a boss without a score
    return {
        "levels": spark.createDataFrame([(i,) for i in WORKED], "id long"),
        "enemies": spark.createDataFrame(enemies, "eid long, e_rank int"),
        "enemy_details": spark.createDataFrame(links, "id long, e_id long, star_id long"),
        "bosses": spark.createDataFrame(bosses, "boss_id long, star_id long, b_rank int"),
        "traps": spark.createDataFrame(traps, "trap_id long, t_rank int"),
        "trap_details": spark.createDataFrame(tlinks, "id long, trap_id long, star_id long"),
        "powerups": spark.createDataFrame(powers, "power_id long, p_rank int"),
        "powerup_details": spark.createDataFrame(plinks, "id long, p_id long, star_id long"),
    }


def test_worked_levels(tables):
    t = tables
    enemy = {r["id"]: r["enemy_rank"] for r in enemy_scores(
        t["levels"], t["bosses"], t["enemies"], t["enemy_details"]).collect()}
    trap = {r["id"]: r["trap_rank"] for r in item_score(
        t["levels"], t["trap_details"], "trap_id", t["traps"], "trap_id", "t_rank",
        "trap_rank", 50.0).collect()}
    power = {r["id"]: r["power_rank"] for r in item_score(
        t["levels"], t["powerup_details"], "p_id", t["powerups"], "power_id", "p_rank",
        "power_rank", 20.0).collect()}
    for level, (e, tr, p) in EXPECTED.items():
        assert enemy[level] == pytest.approx(e), level
        assert trap[level] == tr and power[level] == p, level


def test_half_up_rounding_is_exact(spark):
    # 0.5 steps and values whose float mean is a hair below the half
    rows = [(1, 2), (3, 2), (5, 2), (-1, 2), (-3, 2), (7, 0), (29, 10), (1, 3)]
    df = spark.createDataFrame(rows, "num long, den long")
    got = [r[0] for r in df.select(round_half_up_ratio(df.num, df.den)).collect()]
    assert got == [1, 2, 3, 0, -1, None, 3, 0]


def test_merge_replays(spark):
    cols = ("id long, galaxy_name string, star_label string, prankster string, "
            "star_bits int, coins int, deaths int")
    rows = [
        (10, "G", "GS6", "N", 70, 20, 1), (11, "G", "GS6II", "N", 75, None, 2),
        (12, "G", "GS6", "N", 80, 25, 3),            # second original: larger id merges away
        (10, "G", "GS6", "N", 70, 20, 1),            # an exact repeat counts once
        (20, "H", "1", "Y", 5, 5, 0), (21, "H", "1", "N", 6, 6, 0),  # flags differ: no merge
        (30, "K", "2II", "N", 1, 1, 1),              # a replay alone passes
    ]
    got = {r["id"]: (r["star_bits"], r["coins"], r["deaths"])
           for r in merge_replays(spark.createDataFrame(rows, cols)).collect()}
    # star bits mean of 70, 75, 80 = 75; coins mean of 20, 25 = 22.5 -> 23
    assert got == {10: (75, 23, 1), 20: (5, 5, 0), 21: (6, 6, 0), 30: (1, 1, 1)}
