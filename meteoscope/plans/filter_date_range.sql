-- Raw lines whose date text lies in [20160101, 20180101) by text order.
SELECT * FROM observations WHERE date >= '20160101' AND date < '20180101'
