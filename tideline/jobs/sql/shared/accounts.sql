SELECT * EXCLUDE (v), {
    id: v['Id'], name: v['Name'], accountnumber: v['AccountNumber'], industry: v['Industry'], type: v['Type'],
    billingcountry: v['BillingCountry'], annualrevenue: v['AnnualRevenue']::DECIMAL(18, 2),
    numberofemployees: v['NumberOfEmployees']::INT, ownerid: v['OwnerId'], createddate: v['CreatedDate'],
    lastmodifieddate: v['LastModifiedDate'], isdeleted: v['IsDeleted']::BOOLEAN
} AS typed
FROM crm_records WHERE table_name = 'account'
