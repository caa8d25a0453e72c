-- uses: backfill_learned_labels, purchases
WITH relabelled AS (
    SELECT transaction_id, unnest(['brand', 'category']) AS label_kind,
           unnest([previous_brand, previous_category]) AS loser,
           unnest([master_brand, granular_category]) AS gainer
    FROM backfill_learned_labels
), moves AS (
    SELECT transaction_id, label_kind, unnest([gainer, loser]) AS label, unnest([1, -1]) AS sign
    FROM relabelled
    WHERE gainer IS DISTINCT FROM loser
)
SELECT year_month, label_kind, label, count(*) FILTER (sign = 1) AS lines_gained,
       count(*) FILTER (sign = -1) AS lines_lost,
       ifnull(sum((sign * item_price)::DECIMAL(28, 9)), 0)::DOUBLE AS net_spend
FROM moves JOIN purchases USING (transaction_id)
GROUP BY year_month, label_kind, label
