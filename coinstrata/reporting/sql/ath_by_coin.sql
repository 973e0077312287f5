-- uses: labelled_facts
-- Means are compared as whole numbers of 1e-20, so that equal means tie.
SELECT name, avg(price_vs_ath_pct) AS avg_price_vs_ath,
    rank() OVER (ORDER BY
        sum((price_vs_ath_pct * 100)::HUGEINT) * 1000000000000000000 // count(*) DESC) AS chart_rank
FROM labelled_facts
WHERE price_vs_ath_pct IS NOT NULL
GROUP BY name
ORDER BY chart_rank, name NULLS FIRST
