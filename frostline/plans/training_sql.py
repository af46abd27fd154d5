"""DuckDB reference SQL for the training run queries."""

_RUNS_CTE = """
    entries AS (
        SELECT run_id, generate_subscripts(metrics, 1) AS place, unnest(metrics, recursive := true) FROM training_runs
    ),
    last_entries AS (
        SELECT run_id, name, CASE WHEN NOT isnan(value) THEN value END AS value FROM entries
        QUALIFY row_number() OVER (PARTITION BY run_id, name ORDER BY logged_at DESC NULLS LAST, place DESC) = 1
    ),
    runs AS (
        SELECT * FROM training_runs LEFT JOIN (
            SELECT run_id, max(value) FILTER (name = 'MAE') AS mae, max(value) FILTER (name = 'RMSE') AS rmse,
                max(value) FILTER (name = 'MAPE') AS mape
            FROM last_entries GROUP BY 1
        ) USING (run_id)
    )"""

REGISTER_MODEL_VERSIONS = f"""
    WITH {_RUNS_CTE}
    SELECT run_id, model_name,
        coalesce(
            runs.version,
            coalesce(max(runs.version) OVER (PARTITION BY model_name), 0)
                + row_number() OVER (PARTITION BY model_name, runs.version IS NULL ORDER BY started_at, run_id)
        )::INTEGER AS version,
        runs.version IS NULL AS is_new,
        [p.value FOR p IN params IF p.name = 'features_count'][1] AS features_count, mae, rmse, mape
    FROM runs WHERE runs.version IS NOT NULL OR status = 'FINISHED'
"""

RUN_LEADERBOARD = f"""
    WITH {_RUNS_CTE}
    SELECT model_name, (row_number() OVER best)::INTEGER AS place, run_id, version, mae, rmse
    FROM runs WHERE status = 'FINISHED' AND mae IS NOT NULL
    WINDOW best AS (PARTITION BY model_name ORDER BY mae, rmse NULLS LAST, started_at DESC, run_id)
    QUALIFY place <= 3
"""

MODEL_VERSION_CHANGES = f"""
    WITH {_RUNS_CTE},
    pairs AS (
        SELECT *, lag(version) OVER model AS previous_version, lag(params) OVER model AS previous_params,
            mae - lag(mae) OVER model AS mae_change
        FROM runs WHERE version IS NOT NULL
        WINDOW model AS (PARTITION BY model_name ORDER BY version, run_id)
    )
    SELECT run_id, model_name, version, previous_version,
        list_sort(list_distinct([
            p.name FOR p IN params || previous_params
            IF NOT (list_contains(params, p) AND list_contains(previous_params, p))
        ])) AS changed_params,
        mae_change
    FROM pairs WHERE previous_version IS NOT NULL
"""
