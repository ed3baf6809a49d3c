SELECT * FROM ${portfolio_kpis}
