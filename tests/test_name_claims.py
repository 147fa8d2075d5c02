"""Test that resolving name claims in slices matches resolving them sequentially."""

from random import Random

import pytest

from reelframe.operators import name_claims
from reelframe.operators.name_claims import MAX_SEQ, find_rejected_claims
from reelframe.sources.tables import create_small_dataframe
from tests.support.tables import assert_same_rows

NAME_HOLDERS_SCHEMA = "holder string, name_key string, gone_at bigint"


@pytest.mark.parametrize("slice_claims", [150, 700, 10_000])
def test_matches_sequential_resolution_across_contended_namespaces(spark, slice_claims):
    rng = Random(slice_claims)
    deleted_at = {}
    name_by_holder = {}
    for holder in (f"{namespace}/{row}" for namespace in range(60) for row in range(6)):
        deleted_at[holder] = rng.choice([MAX_SEQ, 2 * rng.randrange(3_000) + 1])
        name_by_holder[holder] = holder[:-1] + rng.choice("abcdef")
    initial = [
        (holder, name, deleted_at[holder]) for holder, name in name_by_holder.items()
    ]

    claims, expected_rejections = [], []
    for seq in range(0, 6_000, 2):
        holder = rng.choice(initial)[0]
        name = holder[:-1] + rng.choice("abcdefg")
        if rng.random() < 0.05:
            holder = f"created by {seq}"
        if deleted_at.setdefault(holder, MAX_SEQ) > seq:
            claims.append((seq, holder, name, deleted_at[holder]))
            holders = {
                other
                for other, held_name in name_by_holder.items()
                if held_name == name and deleted_at[other] > seq
            }
            if holders and holder not in holders:
                expected_rejections.append((seq,))
            else:
                name_by_holder[holder] = name

    rejected_df = find_rejected_claims(
        create_small_dataframe(spark, claims, f"seq bigint, {NAME_HOLDERS_SCHEMA}"),
        create_small_dataframe(spark, initial, NAME_HOLDERS_SCHEMA),
        slice_claims,
    )
    assert 0.2 < len(expected_rejections) / len(claims) < 0.8
    assert_same_rows(rejected_df, expected_rejections)


def test_work_scales_linearly_when_one_name_is_repeatedly_reassigned(
    spark, monkeypatch
):
    num_slices, claims, processed_slices = 12, [], []
    for i in range(num_slices):
        for holder, name in ((f"early {i}", "hot"), (i, f"own {i}"), (i + 1, "hot")):
            claims.append((len(claims), str(holder), name, MAX_SEQ))
    original_decide_pass = name_claims._decide_pass

    def decide_pass_spy(claims, initial, pending_slices):
        processed_slices.extend(pending_slices)
        return original_decide_pass(claims, initial, pending_slices)

    monkeypatch.setattr(name_claims, "_decide_pass", decide_pass_spy)
    initial = create_small_dataframe(
        spark, [("0", "hot", MAX_SEQ)], NAME_HOLDERS_SCHEMA
    )
    rejected_df = find_rejected_claims(
        create_small_dataframe(spark, claims, f"seq bigint, {NAME_HOLDERS_SCHEMA}"),
        initial,
        3,
    )
    assert_same_rows(rejected_df, [(3 * i,) for i in range(num_slices)])
    assert len(processed_slices) <= 5 * num_slices
