WITH ${standard_model}
${company_bridge}
