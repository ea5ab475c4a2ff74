"""The digests that the corpus jobs report, against direct computation on whole tables."""

from __future__ import annotations

import hashlib
from collections import defaultdict

from runlytics.context import table_path
from runlytics.llm.jobs import read_back_chats


def test_chat_digests_match_the_turns(spark, sf001, odd_dir):
    for folder in (sf001, odd_dir):
        turns = spark.read.parquet(table_path(folder, "conversations")).select("conv_id", "turn", "role", "text")
        chats = defaultdict(list)
        for conv, turn, role, text in turns.collect():
            chats[conv].append((turn is not None, turn or 0, (role or "").encode(), (text or "").encode()))
        expected = {}
        for conv, rows in chats.items():
            said = b"".join(role + b"\n" + text + b"\n" for *_, role, text in sorted(rows))
            loss = b"".join(text for *_, role, text in sorted(rows) if role == b"assistant")
            digests = [hashlib.sha256(x).hexdigest() for x in (said, loss)]
            expected[conv] = (len(rows), digests[0], len(loss.decode()), digests[1])
        found = read_back_chats(turns).collect()
        assert {r.conv_id: (r.n_turns, r.turns_sha256, r.loss_chars, r.loss_sha256) for r in found} == expected
        assert len(found) == len(expected)
