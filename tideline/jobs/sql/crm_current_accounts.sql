SELECT * FROM live_accounts
