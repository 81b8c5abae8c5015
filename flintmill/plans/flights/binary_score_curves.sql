WITH pairs AS (
    SELECT DISTINCT flight_id, try_cast(dep_delay AS INT) AS score,
           try_cast(arr_delay AS INT) > 0 AS late
    FROM flights
    WHERE regexp_full_match(dep_delay, '-?[0-9]{1,9}') AND regexp_full_match(arr_delay, '-?[0-9]{1,9}')
), counts AS (
    SELECT DISTINCT score AS threshold, count(*) FILTER (late) OVER (ORDER BY score DESC) AS tp,
           count(*) FILTER (NOT late) OVER (ORDER BY score DESC) AS fp
    FROM pairs
), points AS (
    SELECT *, tp / (tp + fp) AS precision, tp / nullif(max(tp) OVER (), 0) AS recall,
           fp / nullif(max(fp) OVER (), 0) AS fpr
    FROM counts
), strips AS (
    SELECT *,
           (fpr - lag(fpr, 1, 0) OVER w) * (recall + lag(recall, 1, 0) OVER w) / 2 AS roc,
           (recall - lag(recall, 1, 0) OVER w) * (precision + lag(precision, 1, precision) OVER w) / 2
               AS pr
    FROM points WINDOW w AS (ORDER BY threshold DESC)
)
SELECT * EXCLUDE (roc, pr), sum(roc) OVER () AS auc_roc, sum(pr) OVER () AS auc_pr FROM strips
