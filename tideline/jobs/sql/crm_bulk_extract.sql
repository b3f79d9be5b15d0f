SELECT '2025/05/01/opportunity/' || job_id AS export_dir, texts['Id'] AS id, texts['AccountId'] AS accountid,
       texts['Name'] AS name, texts['StageName'] AS stagename, texts['Amount'] AS amount,
       texts['CurrencyIsoCode'] AS currencyisocode, texts['CloseDate'] AS closedate, texts['Probability'] AS probability,
       texts['LeadSource'] AS leadsource, texts['CampaignId'] AS campaignid, texts['DiscountPercent'] AS discountpercent,
       texts['LossReason'] AS lossreason, texts['SalesCycleDays'] AS salescycledays, texts['OwnerId'] AS ownerid,
       texts['CreatedDate'] AS createddate, texts['LastModifiedDate'] AS lastmodifieddate, texts['IsDeleted'] AS isdeleted
FROM opportunities JOIN whole_jobs USING (job_id) WHERE is_latest
