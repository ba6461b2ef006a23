WITH chosen AS (
    SELECT model_name, margin_no, 'standard' AS margin_kind FROM best_draw_margin WHERE margin_no = 8
    UNION ALL
    SELECT model_name, margin_no, 'best' FROM best_draw_margin WHERE is_best
),
classes AS (
    SELECT model_name, margin_kind, class::VARCHAR AS class_name, margin,
        count(*) FILTER (true_class = class) AS support,
        count(*) FILTER (predicted_class = class) AS predicted,
        count(*) FILTER (true_class = class AND predicted_class = class) AS hits,
        hits / greatest(predicted, 1) AS precision_score,
        hits / greatest(support, 1) AS recall_score,
        if(hits = 0, 0, 2 / (1 / precision_score + 1 / recall_score)) AS f1_score
    FROM (SELECT *, unnest([0, 1, 2]) AS class FROM classified_forecasts JOIN chosen USING (model_name, margin_no))
    GROUP BY model_name, margin_kind, class, margin
)
SELECT * EXCLUDE (predicted, hits) FROM classes
UNION ALL
SELECT model_name, margin_kind, 'macro', margin, sum(support)::BIGINT, avg(COLUMNS('_score$'))
FROM classes
WHERE support + predicted > 0
GROUP BY model_name, margin_kind, margin
UNION ALL
SELECT model_name, margin_kind, 'weighted', margin, sum(support)::BIGINT, weighted_avg(COLUMNS('_score$'), support)
FROM classes
GROUP BY model_name, margin_kind, margin
