"""Test the prefix trie against a tuple-based reference implementation. All conversations are synthetic."""

import random
from collections import defaultdict

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelflens.llm import time_forward
from shelflens.llm.batches import count_words
from shelflens.llm.conversation_trie import number_turns, build_prefix_trie
from shelflens.llm.time_forward import SpillingQueue
from shelflens.sources.files import Folder
from tests.llm.samples import frame, generate_text, sha256, words_of
from tests.support import assert_same_rows, columns, collect_sorted

TURN_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "turn": pa.int64(),
        "role": pa.string(),
        "text": pa.string(),
    }
)


def make_conversations_df(spark, rows):
    df = frame(spark, [dict(zip(TURN_SCHEMA.names, row)) for row in rows], TURN_SCHEMA)
    return df.selectExpr(
        "*", "'x' AS depth", "'x' AS parent", "'x' AS slot", "'x' AS n_words"
    )


def build_reference_trie(rows):
    conversations = defaultdict(tuple)
    members = defaultdict(list)
    children = defaultdict(set)
    ordered = sorted(
        (c, t is not None, t or 0, role or "", text or "")
        for c, t, role, text in rows
        if c is not None
    )
    for conv_id, *_, role, text in ordered:
        conversations[conv_id] += ((role, text),)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv_id)
            children[turns[:depth]].update(turns[depth : depth + 1])
    for node, conv_ids in members.items():
        subtree = [path for path in members if path[: len(node)] == node]
        yield {
            "conv_id": min(conv_ids),
            "depth": len(node),
            "parent_conv_id": min(members[node[:-1]]) if node else None,
            "n_convs": len(conv_ids),
            "n_children": len(children[node]),
            "n_leaves": sum(not children[path] for path in subtree),
            "saved_tokens": sum(
                (len(members[path]) - 1) * len(words_of(path[-1][1]))
                for path in subtree
                if path
            ),
            "ends_sha256": sha256(
                ",".join(
                    str(conv_id)
                    for conv_id in conv_ids
                    if conversations[conv_id] == node
                )
            ),
        }


def test_builds_expected_trie_including_empty_conversation(spark):
    rows = [(conv_id, 0, "user", "good morning") for conv_id in (9, 10, 11)] + [
        (11, 1, "assistant", "hello")
    ]
    df = make_conversations_df(spark, rows)
    trie = build_prefix_trie(
        number_turns(df), conv_ids=columns(spark, conv_id=[2, 9, 10, 11])
    )
    cols = (
        "depth",
        "conv_id",
        "parent_conv_id",
        "n_convs",
        "n_children",
        "n_leaves",
        "saved_tokens",
        "ends_sha256",
    )
    assert collect_sorted(trie.with_ending_digests(), *cols) == [
        (0, 2, None, 4, 1, 1, 4, sha256("2")),
        (1, 9, 2, 3, 1, 1, 4, sha256("9,10")),
        (2, 11, 9, 1, 0, 1, 0, sha256("11")),
    ]
    assert collect_sorted(trie.with_turns(df), "depth", "text") == [
        (0, None),
        (1, "good morning"),
        (2, "hello"),
    ]
    assert collect_sorted(
        trie.loss_mask(), "conv_id", "depth", "trained", "weight"
    ) == [
        (9, 1, True, 1 / 3),
        (10, 1, False, 1 / 3),
        (11, 1, False, 1 / 3),
        (11, 2, True, 1.0),
    ]


@pytest.mark.parametrize(
    "tiny", [False, True], ids=["production sizes", "bands of bands, slices and spills"]
)
def test_edge_case_skewed_and_long_conversations_match_reference(spark, tiny):
    rng = random.Random(5)
    rows = [
        (c, turn, "user", rng.choice(["a", "b c", "d e f"]))
        for c in range(-20, 130)
        for turn in range(c % 7)
    ]
    rows += [
        (c * 10**15, turn, "user", "the usual")
        for c in range(1, 80)
        for turn in range(6)
    ]
    rows += [
        (c, turn, "user", "on" if turn != c - 200 else "off")
        for c in range(215, 245, 4)
        for turn in range(40)
    ]
    rows += [
        (300, None, None, None),
        (300, 5, "b", "tie"),
        (300, 5, "a", "z"),
        (300, 5, "a", "é"),
        (300, 5, "a", "é"),
    ]
    rows += [
        (301, -1, "", ""),
        (301, 0, "a", "z"),
        (302, 0, "a:", "b"),
        (303, 0, "a", ":b"),
        (None, 0, "user", "a"),
    ]
    rows += [
        (c, 0, "user", generate_text(30_000, "long") + suffix)
        for c, suffix in ((304, ""), (305, ""), (306, "!"))
    ]
    session = spark.newSession()
    if tiny:
        session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    turns = number_turns(
        make_conversations_df(session, rows), **({"rows_per_task": 30} if tiny else {})
    )
    trie = build_prefix_trie(
        turns, **({"levels_per_band": 4, "messages_in_memory": 3} if tiny else {})
    )
    assert_same_rows(
        trie.with_ending_digests().drop("node", "digest"),
        list(build_reference_trie(rows)),
    )


def test_shards_stay_balanced_with_shared_first_turn_and_very_long_conversation(
    spark, monkeypatch
):
    wide_df = spark.range(9000).selectExpr(
        "id DIV 3 AS conv_id", "id % 3 AS turn", "if(id % 3 = 0, 0, id) AS text"
    )
    deep_df = spark.range(6000).selectExpr("-1", "id", "7")
    max_rows = {}

    def sweep_spy(nodes_df, key, *args, sweep=time_forward._sweep):
        max_rows[key] = max(
            [
                max_rows.get(key, 0),
                *collect_sorted(nodes_df.groupBy(key).count(), "count"),
            ]
        )
        return sweep(nodes_df, key, *args)

    monkeypatch.setattr(time_forward, "_sweep", sweep_spy)
    nodes_df = build_prefix_trie(
        number_turns(wide_df.union(deep_df).selectExpr("*", "'user' AS role"))
    ).nodes
    assert collect_sorted(nodes_df.where("depth = 0"), "n_leaves", "saved_tokens") == [
        (3001, 2999)
    ]
    avg_shard_size = (9000 + 6000 + 3001) / 4
    assert (
        max_rows["shard"] <= avg_shard_size + time_forward.LEVELS_PER_BAND
        and max_rows["band"] <= 2
    )


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.text("a \x08\t\n\x0b\x0c\r\x0e\x1f\x85\xa0🙂", max_size=6),
        min_size=1,
        max_size=6,
    )
)
def test_counts_words_per_text(texts):
    assert count_words(pa.array(texts)[1:]).tolist() == [
        len(words_of(text)) for text in texts[1:]
    ]


def test_empty_table_has_no_nodes(spark):
    assert (
        build_prefix_trie(number_turns(make_conversations_df(spark, [])))
        .with_ending_digests()
        .isEmpty()
    )


def test_queue_spills_without_data_loss(tmp_path):
    rng = random.Random(6)
    queue = SpillingQueue("<2q", 50, Folder(tmp_path.as_uri()))
    pushed = []
    for step in range(40):
        for _ in range(30):
            pushed.append((rng.randrange(step, 60), rng.randrange(-9, 9)))
            queue.push(pushed[-1])
        assert sorted(queue.pop_through((step,))) == sorted(
            item for item in pushed if item[0] == step
        )
    assert sorted(queue.pop_through(())) == sorted(
        item for item in pushed if item[0] >= 40
    )
    assert len(list(tmp_path.iterdir())) > 10


def test_queue_limits_open_runs_and_pops_in_sorted_order(tmp_path):
    rng = random.Random(7)
    queue = SpillingQueue("<2q", 5, Folder(tmp_path.as_uri()), fan_in=3)
    pushed, max_open_runs = [], 0
    for step in range(20):
        for _ in range(61):
            pushed.append((rng.randrange(step, 200), rng.randrange(3)))
            queue.push(pushed[-1])
            max_open_runs = max(max_open_runs, queue.open_runs)
        assert list(queue.pop_through((step,))) == sorted(
            item for item in pushed if item[0] == step
        )
    assert list(queue.pop_through(())) == sorted(
        item for item in pushed if item[0] >= 20
    )
    # The 244 spilled runs fill five merge tiers, each holding at most two runs.
    assert max_open_runs == 10
