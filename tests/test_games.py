"""Game reports against plain Python over the same records."""

import json
import re
from collections import Counter, defaultdict

from keyloom.plans import common, games

UUID = re.compile("[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}")


def parsed(value):
    try:
        found = json.loads(value)
        return found if isinstance(found, dict) else {}
    except (TypeError, ValueError):
        return {}


def commands(spark, folder):
    for r in common.records(spark, folder, "s3").collect():
        yield r, parsed(r.value)


def test_game_report(spark, odd_dir):
    want = defaultdict(lambda: [set(), Counter(), []])
    for r, c in commands(spark, odd_dir):
        game, player, kind, at = (c.get(k) for k in ("game/id", "player/id", "rule/type", "board/position"))
        if not all(isinstance(x, str) and UUID.fullmatch(x) for x in (game, player)):
            continue
        bomb = kind == "cmd/place-bomb" and isinstance(at, list) and len(at) == 2 and all(type(x) is int for x in at)
        if bomb or kind in ("cmd/player-move", "cmd/player-throw-bomb") and c.get("direction") in games.STEPS:
            players, kinds, times = want[game.lower()]
            players.add(player.lower()), kinds.update([kind]), times.append(r.ts)
    got = {r.game_id: tuple(r)[1:] for r in games.game_report(spark, odd_dir).collect()}
    assert got == {g: (len(p), k["cmd/player-move"], k["cmd/player-throw-bomb"], k["cmd/place-bomb"], min(t), max(t)) for g, (p, k, t) in want.items()}


def test_game_activity_windows(spark, small_dir):
    by_key = defaultdict(list)
    for r, c in commands(spark, small_dir):
        if r.key is not None and r.value is not None:
            player = c.get("player/id")
            by_key[r.key].append((round(r.ts.timestamp() * 1000), player if isinstance(player, str) else None))
    want = {}
    for key, events in by_key.items():
        for start in {s for t, _ in events for s in (t - 30_000, t + 1)}:
            inside = [p for t, p in events if start <= t <= start + 30_000]
            counts = Counter(p for p in inside if p is not None)
            top = min(counts.items(), key=lambda x: (-x[1], x[0]), default=(None, 0))
            if inside:
                want[key, start] = (len(inside), len(counts), *top)
    found = games.game_activity_windows(spark, small_dir).collect()
    assert {(r.key, round(r.window_start.timestamp() * 1000)): tuple(r)[3:] for r in found} == want
    assert len(found) == len(want)
