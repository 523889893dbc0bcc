WITH RECURSIVE memberships AS (
    SELECT account, if(holder IN ('Não informado', '-', ''), NULL, holder) AS person,
           sum(greatest(amount_brl, 0)) AS debits
    FROM {{clean_transactions}}
    JOIN {{regular_statements}} USING (source_file)
    GROUP BY ALL
), reachable AS (
    SELECT account, account AS other FROM memberships
    UNION
    SELECT reachable.account, next.account
    FROM reachable
    JOIN memberships AS here ON here.account = reachable.other
    JOIN memberships AS next USING (person)
), accounts AS (
    SELECT account, min(other) AS household FROM reachable GROUP BY account
), households AS (
    SELECT household, count(DISTINCT account) AS n_accounts, count(DISTINCT person) AS n_holders,
           sum(debits) AS household_debits
    FROM accounts
    JOIN memberships USING (account)
    GROUP BY household
)
SELECT * FROM accounts JOIN households USING (household)
