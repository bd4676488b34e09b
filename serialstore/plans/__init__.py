"""Jobs built from the operators: loads, reports and audits over the store's tables."""
