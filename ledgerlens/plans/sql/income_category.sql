SELECT id, income,
       CASE WHEN income IS NULL THEN 'Unknown' WHEN income < 20000 THEN 'Low'
            WHEN income < 70000 THEN 'Medium' ELSE 'High' END AS income_category
FROM bank_customers
