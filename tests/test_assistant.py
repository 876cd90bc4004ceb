# All questions, answers and chat turns in this file are synthetic test data.

import json
import uuid
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from candlemill.operators import analyses, generation, history, horizons
from candlemill.operators import market_context as context
from candlemill.operators.exchanges import add_tags
from candlemill.operators.prompts import (
    KnowledgeSources,
    PromptTemplates,
    build_prompts,
)
from candlemill.plans import assistant
from candlemill.queries.analyses import horizon_report_commentary, horizon_reports
from candlemill.sources import layouts
from candlemill.sources.stored_table import StoredTable
from tests.support import (
    simulate_large_data,
    CREATED_AT,
    at,
    get_data_file_mtimes,
    frame,
    make_question_row,
    table,
    values,
    make_watch_list,
)


def make_message_row(
    message_id, text, chat_id="chat", is_bot=False, created_at=CREATED_AT
):
    return {
        "id": message_id,
        "chat_id": chat_id,
        "message_text": text,
        "is_bot": is_bot,
        "created_at": created_at,
    }


def make_knowledge(spark, messages=()):
    return KnowledgeSources(
        make_watch_list(spark, "AAA", "NOBARS"),
        table(spark, "stock_data", [{"symbol": "AAA", "ts": at("2025-03-03")}]),
        table(
            spark,
            "stock_embeddings",
            [{"id": 1, "embedding": [1.0, 0.0], "document": "a {question}"}],
        ),
        table(spark, "chat_messages", messages),
    )


@pytest.mark.parametrize("inline_limit", [1_000, 2])
def test_symbol_matching_is_independent_of_inline_limit(spark, inline_limit):
    watch_list = make_watch_list(
        spark, "QELT", "^X.B", "RK", "QEL", "Z", inline_limit=inline_limit
    )
    texts = ["the market for qelt", "", "^XaB unwatched", "Z\nMARKET ^X.B, Z", None]
    questions_df = frame(spark, "question_id long, question string", enumerate(texts))
    default_symbols = ["QELT", "^X.B", "RK", "QEL"]
    with_symbols_df = context.add_question_symbols(questions_df, watch_list)
    assert [
        row[1:]
        for row in values(with_symbols_df, "question_id", "symbols", "is_default")
    ] == [
        (["QELT", "RK", "QEL"], False),
        (default_symbols, True),
        (default_symbols, True),
        (["^X.B", "RK", "Z"], False),
        (default_symbols, True),
    ]
    tags = values(
        add_tags(questions_df, "question_id", "question", watch_list),
        "question_id",
        "symbols",
        "whole_word_symbols",
    )
    assert [row for row in tags if row[1]] == [(3, ["^X.B", "RK", "Z"], ["^X.B", "Z"])]
    assert values(
        watch_list.restrict(frame(spark, "symbol string", [("Z",), ("z",), (None,)])),
        "symbol",
    ) == ["Z"]


def test_empty_watch_list_matches_no_symbols(spark):
    questions_df = frame(spark, "question_id long, question string", [(1, "anything")])
    assert values(
        context.add_question_symbols(questions_df, make_watch_list(spark)), "symbols"
    ) == [[]]


def test_context_text_matches_expected_format(spark):
    bars_df = frame(
        spark,
        "symbol string, ts timestamp_ntz, open double, high double, low double, close double, volume double",
        [
            ("A", at("2025-03-03 11:00"), 2.675, 0.125, None, 99.999, 12345678.0),
            ("A", at("2025-03-03 10:00"), 1.0, 1.0, 1.0, 100.0, None),
            ("B", at("2025-03-03 12:00"), 1.0, 1.0, 1.0, 1.0, 1.0),
            ("B", at("2025-03-03 09:00"), 0.0, 0.0, 0.0, 0.0, 0.0),
            ("STALE", at("2020-01-01"), 1.0, 1.0, 1.0, 1.0, 1.0),
        ],
    )
    symbol_lists_df = frame(spark, "symbols array<string>", [(["A", "B", "STALE"],)])
    latest_bars_df = context.get_latest_bars_per_symbol_list(
        symbol_lists_df, make_watch_list(spark, "A", "B", "STALE"), bars_df, limit=4
    )
    assert values(context.build_context_texts(latest_bars_df), "context") == [
        "Recent stock data available for analysis (4 records):\n"
        "\n== B ==\n"
        "2025-03-03 12:00: open=$1.00, high=$1.00, low=$1.00, close=$1.00, volume=1.0\n"
        "2025-03-03 09:00: open=$0.00, high=$0.00, low=$0.00, close=$0.00, volume=0.0\n"
        "\n== A ==\n"
        "2025-03-03 11:00: open=$2.67, high=$0.12, low=n/a, close=$100.00, volume=12345678.0\n"
        "2025-03-03 10:00: open=$1.00, high=$1.00, low=$1.00, close=$100.00, volume=n/a\n"
        "Period change: -0.00% (from $100.00 to $100.00)\n"
    ]


@pytest.mark.parametrize("max_turns", [None, 0, 3, 64, 70])
def test_long_chat_history_is_truncated_only_by_max_turns(spark, max_turns):
    turns = [
        make_message_row(n, None if n % 7 == 0 else f"line\n{n % 5}", is_bot=n % 3 == 1)
        for n in range(200)
    ]
    lines = [
        ("AI: " if turn["is_bot"] else "User: ") + (turn["message_text"] or "")
        for turn in turns
    ]
    unrelated_turns = [
        make_message_row(500, "elsewhere", "Chat"),
        make_message_row(501, "no chat", None),
    ]
    history_df = history.conversation_history(
        table(spark, "chat_messages", unrelated_turns + turns[::-1]), max_turns
    )
    turn_limit = len(turns) if max_turns is None else max_turns
    assert values(history_df, "id", "turn_count", "history") == [
        *(
            (n, n, "\n".join(lines[max(n - turn_limit, 0) : n]))
            for n in range(200)
            if n % 3 != 1
        ),
        (500, 0, ""),
    ]


def test_prompt_context_falls_back_from_vectors_to_bars_to_none(spark):
    questions = [
        make_question_row(1, "{history}", embedding=[2.0, 1.0]),
        make_question_row(2, "aaa", chat_id="other", embedding=[0.0, 0.0]),
        make_question_row(3, "nobars", asked_at="2025-03-14 12:01"),
    ]
    messages = [
        make_message_row(2, None, is_bot=True),
        make_message_row(1, "same time", created_at=at("2025-03-14 12:00")),
    ]
    templates = PromptTemplates(
        with_data="{context}|{history}|{question}", without_data="none|{history}"
    )
    prompts_df = build_prompts(
        table(spark, "chat_questions", questions),
        make_knowledge(spark, messages),
        templates,
    )
    first, second, third = values(
        prompts_df, "question_id", "context_source", "used_crawled_data", "prompt"
    )
    assert first == (1, "vectors", True, "a {question}|AI: |{history}")
    assert second[:3] == (2, "bars", True) and second[3].endswith("volume=n/a\n||aaa")
    assert third == (3, "none", False, "none|User: same time\nAI: ")


def test_reply_parsing_returns_first_text_part_or_raw_body(spark):
    def make_reply(*texts):
        return json.dumps(
            {"candidates": [{"content": {"parts": [{"text": text} for text in texts]}}]}
        )

    cases = [
        (200, make_reply("é\n", "second"), "text", "é\n"),
        (399, make_reply(""), "text", ""),
        *(
            (200, body, "raw", body)
            for body in (
                make_reply(5, "second"),
                make_reply(None),
                make_reply(),
                "null",
                make_reply("x").upper(),
            )
        ),
        *(
            (200, body, "failed", None)
            for body in (None, "", make_reply("cut")[:-1], make_reply("x") + " more")
        ),
        *((status, make_reply("x"), "failed", None) for status in (400, None)),
    ]
    replies_df = frame(
        spark,
        "n int, reply_status int, reply_body string",
        [(n, *case[:2]) for n, case in enumerate(cases)],
    )
    actual = values(
        generation.parse_model_replies(replies_df), "n", "status", "answer", "error"
    )
    assert [row[1:3] for row in actual] == [case[2:] for case in cases]
    assert all(bool(error) == (status == "failed") for _, status, _, error in actual)


def test_batch_generate_isolates_row_failures_and_materializes_results_once(
    spark, tmp_path
):
    def fake_model(prompt):
        return {"ok": uuid.uuid4().hex, "nothing": None, "surrogate": "\ud800"}[prompt]

    prompts_df = frame(
        spark,
        "n int, prompt string",
        enumerate(["ok", "raises", "nothing", "surrogate", "ok"]),
    )
    results_df = assistant.batch_generate(prompts_df, fake_model, str(tmp_path))
    assert [failed for _, failed in values(results_df, "n", "failed")] == [
        False,
        True,
        True,
        True,
        False,
    ]
    assert values(results_df) == values(results_df)


@pytest.mark.parametrize(
    ("max_turns", "last_answer"),
    [
        (None, "<User: a\nAI: <|a>\nUser: fail\nAI: Error generating response|b>"),
        (1, "<User: fail\nAI: Error generating response|b>"),
    ],
)
def test_history_includes_previous_answers_after_model_failure(
    spark, max_turns, last_answer
):
    def fake_model(prompt):
        if prompt.endswith("fail"):
            raise TimeoutError
        return f"<{prompt}>"

    questions = [
        make_question_row(2, "b"),
        make_question_row(1, "fail"),
        make_question_row(3, "a", asked_at="2025-03-01"),
        make_question_row(4, "", chat_id="Chat"),
    ]
    answers_df = generation.answer_chats(
        table(spark, "chat_questions", questions),
        fake_model,
        "{history}|{question}",
        max_turns,
    )
    assert values(answers_df, "question_id", "turn", "answer") == [
        (1, 2, None),
        (2, 3, last_answer),
        (3, 1, "<|a>"),
        (4, 1, "<|>"),
    ]


def test_new_messages_are_appended_in_chronological_order(spark, tmp_path):
    existing_df = table(
        spark,
        "chat_messages",
        [make_message_row(40, "earlier"), make_message_row(41, "earlier")],
    )
    messages = StoredTable(
        spark, str(tmp_path / "messages"), layouts.MESSAGES, existing_df
    )
    first_batch = [
        make_question_row(1, "q2", "a2"),
        make_question_row(2, "q3", reply_status=500),
        make_question_row(3, "q1", "a1", asked_at="2025-02-01"),
    ]
    for batch in (first_batch, [*first_batch, make_question_row(4, "q4", "a4")]):
        assistant.append_messages(
            generation.parse_model_replies(table(spark, "chat_questions", batch)),
            messages,
        )
    expected_texts = [
        "earlier",
        "earlier",
        "q1",
        "a1",
        "q2",
        "a2",
        "q3",
        "Error generating response",
        "q4",
        "a4",
    ]
    assert values(messages.read(), "id", "message_text") == list(
        enumerate(expected_texts, 40)
    )


def test_interrupted_run_resumes_without_duplicate_model_calls_or_writes(
    spark, warehouse, monkeypatch
):
    def fake_model(prompt):
        if prompt.endswith("fail"):
            raise TimeoutError
        return f"AAA daily {uuid.uuid4().hex}"

    def fail_append(_df):
        raise OSError("stopped")

    questions_df = table(
        spark,
        "chat_questions",
        [
            make_question_row(1),
            make_question_row(2, "fail"),
            make_question_row(3, save_analysis=False),
        ],
    )
    answers = warehouse.table(layouts.ANSWERS)
    outputs = assistant.ExchangeTables.of(warehouse)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(outputs.records, "append", fail_append)
        assistant.answer_questions(
            questions_df, make_knowledge(spark), fake_model, answers, outputs
        )
    saved_answers = values(answers.read(), "question_id", "answer")

    resumed_df = assistant.answer_questions(
        questions_df, make_knowledge(spark), fake_model, answers, outputs
    )
    assert values(resumed_df, "question_id", "answer") == saved_answers
    bot_messages = values(
        outputs.messages.read().filter("is_bot"), "question_id", "message_text"
    )
    assert bot_messages == [
        saved_answers[0],
        (2, "Error generating response"),
        saved_answers[2],
    ]
    assert values(outputs.analyses.read(), "id", "content", "symbols") == [
        (1, saved_answers[0][1], ["AAA"])
    ]
    records = [
        json.loads(line)
        for path in get_data_file_mtimes(outputs.records.path)
        for line in Path(path).read_text().splitlines()
    ]
    assert records == [
        {
            "title": "Stock Analysis - 2025-03-14 12:00",
            "timestamp": "2025-03-14T12:00:00",
            "chat_id": "chat",
            "user_question": "?",
            "analysis": saved_answers[0][1],
            "symbols": ["AAA"],
            "time_period": "daily",
            "question_id": 1,
        }
    ]


def test_search_matches_literally_and_can_be_limited_to_latest_analyses(spark):
    contents = ["up 5% in the SUPPORT zone", "support zone 55", None, "Đo 5%, 5%"]
    analyses_df = table(
        spark,
        "stock_analyses",
        [
            {"id": n, "content": text, "created_at": CREATED_AT}
            for n, text in enumerate(contents)
        ],
    )
    phrases = ["Support Zone", "5%", "5%", "đO", "_", ""]
    assert values(analyses.search_analyses(analyses_df, phrases, ["id"])) == [
        ("5%", 0, 2),
        ("5%", 3, 2),
        ("Support Zone", 0, 1),
        ("đO", 3, 1),
    ]
    assert values(
        analyses.search_analyses(
            analyses.get_latest_analyses(analyses_df, 3), phrases, ["id"]
        )
    ) == [
        ("5%", 3, 1),
        ("đO", 3, 1),
    ]


def test_reports_include_symbol_and_horizon_moving_averages(spark, small_dir):
    for row in horizon_reports(spark, small_dir).collect():
        assert row.symbol in row.report and "Trend: n/a" in row.report
        for sma_column in ("sma_20", "sma_50", "sma_200"):
            formatted_value = (
                "n/a" if row[sma_column] is None else f"{row[sma_column]:.2f}"
            )
            is_in_report = (
                f"\n{sma_column.removeprefix('sma_')}-bar average: {formatted_value}\n"
                in row.report
            )
            assert is_in_report == (
                sma_column in horizons.HORIZONS[row.horizon].averages
            )


def test_reports_accept_custom_templates_and_slots(spark):
    bars = [
        {"symbol": symbol, "timeframe": "monthly", "ts": CREATED_AT, "close": 2.0}
        for symbol in "AB"
    ]
    reports_df = horizons.add_reports(
        horizons.compute_horizon_metrics(table(spark, "stock_data_v2", bars)),
        templates={"long": "{symbol} {close} {sector} {rsi}"},
        slots=frame(spark, "symbol string, sector string", [("A", "mining")]),
    )
    assert values(reports_df, "report") == ["A 2.00 mining n/a", "B 2.00 n/a n/a"]


def test_generates_four_section_commentary_per_symbol_and_horizon(spark, data_dir):
    commentary_df = horizon_report_commentary(spark, data_dir)
    assert values(commentary_df, "symbol", "horizon") == sorted(
        set(values(horizon_reports(spark, data_dir), "symbol", "horizon"))
    )
    for row in commentary_df.collect():
        sections = [
            f"{heading}: {row[column]}"
            for column, heading in horizons.COMMENTARY_SECTIONS.items()
        ]
        assert (
            row.symbol in row.prompt
            and row.error is None
            and row.commentary == "\n".join(sections)
        )


def test_parses_sections_with_markdown_headings(spark):
    answer = F.lit("Sure.\n**Trend:** up\nand up\n\n## Risks:\n- conclusion: hold")
    assert values(
        spark.range(1).select(*horizons.parse_commentary_sections(answer).values())
    ) == [("up\nand up", None, None, "hold")]


def test_skewed_chat_history_is_distributed_across_partitions(spark):
    messages_df = spark.range(3_000).selectExpr(
        "id",
        "IF(id % 3 = 0, 'hot', string(id div 9)) AS chat_id",
        "false AS is_bot",
        "string(id) AS message_text",
    )
    with simulate_large_data(spark):
        history_df = history.conversation_history(messages_df).withColumn(
            "task", F.spark_partition_id()
        )
        hot_key_rows = [row for row in history_df.collect() if row.chat_id == "hot"]
    assert all(
        row.history == "\n".join(f"User: {n}" for n in range(0, row.id, 3))
        for row in hot_key_rows
    )
    assert len(hot_key_rows) == 1_000 and len({row.task for row in hot_key_rows}) > 4


def test_analyses_with_same_symbol_and_timestamp_are_ranked_across_partitions(spark):
    analyses_df = table(
        spark,
        "stock_analyses",
        [{"id": n, "symbols": ["A"], "created_at": CREATED_AT} for n in range(800)],
    )
    with simulate_large_data(spark):
        ranked_df = analyses.analyses_by_symbol(
            analyses_df, table(spark, "tracked_symbols", [{"symbol": "A"}])
        )
        assert values(ranked_df, "rank", "id") == [
            (800 - n, n) for n in reversed(range(800))
        ]
        assert (
            max(values(ranked_df.groupBy(F.spark_partition_id()).count(), "count"))
            < 200
        )
