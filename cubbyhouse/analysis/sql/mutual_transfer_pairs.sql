-- uses: transfer_wish_counts
SELECT there.date, there.source AS unit_a, there.target AS unit_b, there.children AS a_to_b, back.children AS b_to_a,
       least(there.children, back.children) AS swaps
FROM transfer_wish_counts there
JOIN transfer_wish_counts back ON back.date = there.date AND back.source = there.target AND back.target = there.source
WHERE there.source < there.target
