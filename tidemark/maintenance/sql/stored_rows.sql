-- The rows of all three feed tables, with null in the columns of other feeds.
SELECT 'price' AS feed, * FROM price_samples
UNION ALL BY NAME
SELECT 'blocktip' AS feed, * FROM tip_samples
UNION ALL BY NAME
SELECT 'fees' AS feed, * FROM fee_samples
