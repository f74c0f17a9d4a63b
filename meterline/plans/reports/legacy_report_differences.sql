SELECT coalesce(old.account, new.account) AS account, coalesce(old.kind, new.kind) AS kind,
       coalesce(old.name, new.name) AS name,
       old.mtd AS legacy_mtd, new.mtd, old.forecast AS legacy_forecast, new.forecast,
       old.prior_month AS legacy_prior_month, new.prior_month, old.change_pct AS legacy_change_pct, new.change_pct
FROM {{legacy_report_lines}} AS old
FULL JOIN {{numeric_report_lines}} AS new
    ON old.account = new.account AND old.kind = new.kind AND old.name IS NOT DISTINCT FROM new.name
