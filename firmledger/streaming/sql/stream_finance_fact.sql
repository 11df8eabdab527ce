FROM ${fct_org_finance}
