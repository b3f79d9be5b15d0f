-- The records of every download. Those of export files have "is_latest".
SELECT r.* EXCLUDE (v), job_id, file_number, {
    id: v['Id'], accountid: v['AccountId'], name: v['Name'], stagename: v['StageName'],
    amount: v['Amount']::DECIMAL(18, 2), currencyisocode: v['CurrencyIsoCode'], closedate: v['CloseDate']::DATE,
    probability: v['Probability']::SMALLINT, leadsource: v['LeadSource'], campaignid: v['CampaignId'],
    discountpercent: v['DiscountPercent']::DECIMAL(5, 2), lossreason: v['LossReason'],
    salescycledays: v['SalesCycleDays']::INT, ownerid: v['OwnerId'], createddate: v['CreatedDate'],
    lastmodifieddate: v['LastModifiedDate'], isdeleted: v['IsDeleted']::BOOLEAN
} AS typed
FROM crm_records r JOIN downloads USING (response_id) WHERE table_name = 'opportunity'
