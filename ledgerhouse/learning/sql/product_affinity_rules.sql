WITH RECURSIVE holdings AS MATERIALIZED (
    SELECT DISTINCT cust_id, sub_product FROM ${daily_links} NATURAL JOIN ${daily_accounts}
    WHERE record_date = DATE '2024-12-31' AND is_actv = 'Y' AND sub_product IS NOT NULL
), subsets(cust_id, items) AS (
    SELECT cust_id, [sub_product] FROM holdings
    UNION ALL
    SELECT cust_id, list_append(items, sub_product) FROM subsets JOIN holdings USING (cust_id)
        WHERE sub_product > items[-1]
), supports AS (
    SELECT items, count(*) AS baskets, count(*) / (SELECT count(DISTINCT cust_id) FROM holdings) AS part
    FROM subsets GROUP BY items
), rules AS (
    SELECT list_filter(items, lambda item: item <> consequent) AS antecedent, consequent, baskets AS support_count
    FROM (SELECT *, unnest(items) AS consequent FROM supports WHERE baskets >= 2 AND part >= 0.005)
)
SELECT rules.*, support_count / premise.baskets AS confidence, confidence / conclusion.part AS lift
FROM rules JOIN supports premise ON premise.items = antecedent
    JOIN supports conclusion ON conclusion.items = [consequent]
WHERE confidence >= 0.2
