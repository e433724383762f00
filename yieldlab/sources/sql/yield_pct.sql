(20000 * count(*) FILTER (passed) + count(*)) // (2 * count(*)) / 100
