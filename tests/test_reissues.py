"""Test that pointer doubling matches a step-by-step traversal of each reissue chain."""

import random
from collections import defaultdict

import pytest

from limitwatch.operators.reissues import (
    resolve_current_account_numbers,
    recover_orphan_decisions,
)
from tests.support import assert_same_rows, table


def make_chain(accounts) -> dict[int, int]:
    accounts = list(accounts)
    return dict(zip(accounts, accounts[1:]))


def random_successors(seed: int) -> dict[int, int]:
    rng = random.Random(seed)
    return {
        account: account // 25 * 25 + rng.randrange(25)
        for account in rng.sample(range(300), 280)
    }


SUCCESSOR_GRAPHS = {
    "one step": {1: 2},
    "self pointer": {1: 1, 2: 1},
    "long chain": make_chain(range(1100)),
    "long ring": make_chain([*range(37), 0]),
    "ring of a power of two": make_chain([*range(16, 0, -1), 16]) | {20: 3},
    "long tail into a short ring": make_chain([*range(40), 38]),
    "star": {account: 0 for account in range(1, 200)} | make_chain([0, 500, 501]),
    "forest with rings": random_successors(1),
}
parametrize_graphs = pytest.mark.parametrize(
    "successors", SUCCESSOR_GRAPHS.values(), ids=SUCCESSOR_GRAPHS
)


def follow_chain(successors: dict[int, int], account: int) -> list[int]:
    """Return the distinct accounts visited from `account` until the chain ends or cycles."""
    visited = {}
    while account is not None and account not in visited:
        visited[account] = True
        account = successors.get(account)
    return list(visited)


@parametrize_graphs
def test_resolves_current_account_numbers(spark, successors):
    expected = []
    for old_account in successors:
        path = follow_chain(successors, old_account)
        if path[-1] in successors:
            expected.append((old_account, None, None, True))
        else:
            expected.append((old_account, path[-1], len(path) - 1, False))
    reissues = table(spark, "account_reissue", list(successors.items()))
    assert_same_rows(resolve_current_account_numbers(reissues), expected)


@parametrize_graphs
def test_orphan_decisions_resolve_to_nearest_offered_predecessor(spark, successors):
    accounts = sorted({*successors, *successors.values(), 9999})
    offered_accounts = [account for account in accounts if account % 23 in (1, 4, 20)]
    predecessors = defaultdict(list)
    for offered_account in offered_accounts:
        for hops, account in enumerate(follow_chain(successors, offered_account)):
            predecessors[account].append((hops, offered_account))
    expected = []
    for orphan in set(accounts) - set(offered_accounts):
        hops, nearest = min(predecessors[orphan], default=(None, None))
        expected.append((orphan, 2, len(predecessors[orphan]), nearest, hops))

    recovered = recover_orphan_decisions(
        table(spark, "base", [(account,) for account in [*offered_accounts * 2, None]]),
        table(spark, "decision", [(account,) for account in [*accounts * 2, None]]),
        table(spark, "account_reissue", list(successors.items())),
    )
    assert_same_rows(recovered, expected)
