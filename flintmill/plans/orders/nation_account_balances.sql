SELECT n_nationkey,
       (SELECT count(*) FROM customer WHERE c_nationkey = n_nationkey) AS n_customers,
       (SELECT sum(try_cast(c_acctbal::VARCHAR AS DECIMAL(38, 2))) FROM customer
        WHERE c_nationkey = n_nationkey) AS customer_balance,
       (SELECT count(*) FROM supplier WHERE s_nationkey = n_nationkey) AS n_suppliers,
       (SELECT sum(try_cast(s_acctbal::VARCHAR AS DECIMAL(38, 2))) FROM supplier
        WHERE s_nationkey = n_nationkey) AS supplier_balance,
       n_name
FROM nation
