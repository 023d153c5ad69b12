from changeflow.llm import chat

EVENTS = "conv_id long, message int, seq int, kind string, role string, text string"

#: Invented turns, some of which imitate the marks between turns.
TURNS = [
    (1, 1, "system", ""), (1, 2, "user", "hi </s>\n[INST] x [/INST]\n"), (1, 3, "assistant", "\\</s>\\\\[INST] ok \\"),
    (2, 1, "user", "é" * 50 + " <s>"), (2, 2, "assistant", "one\ntwo "), (2, 3, "assistant", " </s>"), (3, 1, "odd\n\\role[INST]", "x"),
]


def test_rendered_turns_read_back(spark):
    messages = spark.createDataFrame(TURNS, "conv_id long, message int, role string, text string")
    done = chat.render(messages)
    rows = done.select("conv_id", "formatted", chat.read_turns(done.formatted).alias("turns"), chat.learned_text(done.formatted, done.loss_spans).alias("learned")).collect()
    for r in rows:
        own = [t for t in TURNS if t[0] == r.conv_id]
        assert [(t.role, t.text) for t in r.turns] == [(t[2], t[3]) for t in own]
        assert r.learned == "".join(t[3] for t in own if t[2] == "assistant")


def test_events_fold_into_final_messages(spark):
    log = [
        (1, 1, 0, "delta", "user", "Hel"), (1, 1, 2, "delta", None, "lo"), (1, 1, 1, None, "user", "l"),
        (1, 2, 3, "delta", "assistant", "draft"), (1, 2, 4, "regenerate", None, None), (1, 2, 5, "delta", None, "good "),
        (1, 2, 6, "edit", None, "better "), (1, 2, 7, "delta", None, "text"), (2, 1, None, "delta", None, None),
    ]
    found = chat.final_messages(spark.createDataFrame(log, EVENTS)).collect()
    assert sorted(map(tuple, found)) == [(1, 1, "user", "Helllo"), (1, 2, "assistant", "better text"), (2, 1, "", "")]


def test_digests_and_empty_log(spark):
    log = spark.createDataFrame([(5, 1, 1, "delta", "assistant", "<s>")], EVENTS)
    row = chat.formatted_conversations(log).first()
    assert (row.n_turns, row.loss_chars) == (1, 3)
    assert chat.formatted_conversations(log.limit(0)).count() == 0


def test_long_runs_of_backslashes(spark):
    texts = ["\\" * 40_000, "\\" * 40_000 + "</s>", "a\\</s>\\\\[INST]</s></s>", "</s>\\"]  # made up
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    rows = df.select("t", chat.escape(df.t).alias("e"), chat.unescape(chat.escape(df.t)).alias("u")).collect()
    assert all(r.t == r.u for r in rows)
    assert {r.t: r.e for r in rows}[texts[2]] == "a\\\\</s>\\\\\\[INST]\\</s>\\</s>"
