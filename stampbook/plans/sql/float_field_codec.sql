-- P = 21888242871839275222246405745257275088548364400416034343698204186575808495617, split as
-- head (first 58 digits) and tail (last 19 digits) so that P + v is formed with 128-bit integers.
WITH f AS (
    SELECT dataset, seq, float_value,
           CASE WHEN isfinite(float_value)
                THEN CAST(round_even(trunc(float_value * 1e9), -6) AS HUGEINT) END AS v
    FROM dataset_records WHERE float_value IS NOT NULL)
SELECT dataset, seq, float_value,
       CASE WHEN v >= 0 THEN CAST(v AS VARCHAR)
            WHEN v < 0 AND 8204186575808495617 + v >= 0
                THEN '2188824287183927522224640574525727508854836440041603434369'
                     || lpad(CAST(8204186575808495617 + v AS VARCHAR), 19, '0')
            WHEN v < 0
                THEN '2188824287183927522224640574525727508854836440041603434368'
                     || lpad(CAST(8204186575808495617 + v + 10000000000000000000 AS VARCHAR), 19, '0')
       END AS field,
       CAST(v AS DOUBLE) / 1e9 AS decoded,
       v IS NOT NULL AS valid
FROM f
